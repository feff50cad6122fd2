"""Entry point for ``python -m matchlog`` and ``spark-submit``."""

from matchlog.cli import main

if __name__ == "__main__":
    main()
