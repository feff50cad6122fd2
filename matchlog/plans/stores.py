"""Output paths shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Stores:
    """Storage paths under one output root."""

    root: str

    @property
    def log(self) -> str:
        """Path to the event log."""
        return f"{self.root}/log"

    @property
    def archive(self) -> str:
        """Path to the raw document archive."""
        return f"{self.root}/archive"

    @property
    def events(self) -> str:
        """Path to the keyed event table."""
        return f"{self.root}/serving/events"

    @property
    def hero_stats(self) -> str:
        """Path to the keyed table of each hero's statistics from the last run that included it."""
        return f"{self.root}/serving/hero_stats"

    @property
    def serving(self) -> dict[str, str]:
        """Paths to both keyed serving tables, by table name."""
        return {"events": self.events, "hero_stats": self.hero_stats}

    @property
    def published(self) -> str:
        """Base path for the keyed copies of batch statistics."""
        return f"{self.root}/serving/published"

    @property
    def snapshots(self) -> str:
        """Path to the JSON exports of hero statistics."""
        return f"{self.root}/snapshots"

    @property
    def warehouse(self) -> str:
        """Base path for the batch layer's tables."""
        return f"{self.root}/warehouse"

    @property
    def quarantine(self) -> str:
        """Path to the quarantined log records."""
        return f"{self.root}/quarantine"
