"""Full-overwrite outputs written to fixed locations for downstream consumers."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlog.sources.files import Folder, generate_owned_name

# Suffix of the sibling directory that holds an output's staged and archived copies.
COPIES_SUFFIX = ".copies"

_NAME_FILE = "_copy_name"
# Spark's defaults trim whitespace and mishandle embedded quotes, backslashes and line breaks.
_LOSSLESS_OPTIONS = {
    "csv": {
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Run ``write_fn`` on a staging directory, then rename that directory to ``path``.

    A failed write leaves the existing output intact, and a successful one archives it.
    """
    parent_path, _, name = Folder(spark, path).path.rpartition("/")
    parent = Folder(spark, parent_path)
    copy_id = generate_owned_name()
    write_fn(f"{parent_path}/{name}{COPIES_SUFFIX}/{copy_id}")
    parent.publish_text(f"{name}{COPIES_SUFFIX}/{copy_id}/{_NAME_FILE}", copy_id)
    if parent.has(name):
        old_id = parent.read_text(f"{name}/{_NAME_FILE}")
        parent.rename(
            name,
            f"{name}{COPIES_SUFFIX}/{old_id if old_id.isalnum() else uuid.uuid4().hex}",
        )
    parent.rename(f"{name}{COPIES_SUFFIX}/{copy_id}", name)


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the plain Parquet directory ``root/name`` with ``df`` and read it back."""
    replace_folder(df.sparkSession, f"{root}/{name}", df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")


@dataclass(frozen=True)
class Sink:
    """A destination in any format that Spark can write.

    Attributes:
        folder: Output directory for file formats. Connectors set their destination in ``options``.
        key_option: Name of the connector option that specifies the upsert key column.
    """

    folder: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    key_option: str = "key"

    def replace(self, df: DataFrame, key: str) -> None:
        """Overwrite the destination with ``df``, raising if the write fails."""
        writer = df.write.format(self.format).options(
            **{self.key_option: key} | self._options()
        )
        if self.folder:
            replace_folder(df.sparkSession, self.folder, writer.save)
        else:
            writer.mode("overwrite").save()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the destination. File formats use ``schema``; connectors supply their own."""
        # Use a unique null sentinel so that empty CSV strings are not read as null.
        null_options = {"nullValue": uuid.uuid4().hex} if self.format == "csv" else {}
        reader = spark.read.format(self.format).options(
            **null_options | self._options()
        )
        return reader.schema(schema).load(self.folder) if self.folder else reader.load()

    def _options(self) -> dict[str, str]:
        if any(name.lower() == "path" for name in self.options):
            raise ValueError(
                "give a path as the sink's folder, whose old content is set aside"
            )
        return {**_LOSSLESS_OPTIONS.get(self.format, {}), **self.options}
