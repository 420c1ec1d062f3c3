"""Drop zones where upstream producers land raw, unvalidated CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.csv_text import split_records
from haulcast.sources.bronze import CsvLayout

# Characters to percent-encode in archived lines. The escape character itself must come first.
_ESCAPES = (("%", "%25"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D"))


@dataclass(frozen=True)
class DropZone:
    """A directory of CSV files that share a layout, each starting with a header line.

    Quoted fields may contain line breaks, so each file is read by a single task. Producers should
    limit files to a few hundred megabytes.
    """

    path: str
    layout: CsvLayout

    def records(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read ``file_name`` and ``line_text`` per record, skipping headers and empty lines."""
        reader = spark.readStream if streaming else spark.read
        files_df = reader.text(self.path, wholetext=True, recursiveFileLookup=True)
        records = F.posexplode(split_records(F.col("value"), len(self.layout.schema)))
        file_name = F.col("_metadata.file_path").alias("file_name")
        lines_df = files_df.select(file_name, records.alias("earlier", "line_text"))
        return lines_df.filter(
            (F.col("earlier") > 0) & (F.col("line_text") != "")
        ).drop("earlier")


class ArchiveZone(DropZone):
    """A drop zone for replaying a past delivery from its archived lines.

    Each line is stored with its line number and file name, so no shuffle by file is needed, and
    neither file names nor embedded line breaks can corrupt the directory's contents.
    """

    def redeliver(self, lines_df: DataFrame) -> None:
        """Append ``file_name``, ``line_no`` and ``line_text`` rows to the zone."""
        escaped = [
            _apply_replacements(F.col(name), _ESCAPES)
            for name in ("file_name", "line_text")
        ]
        lines_df.select(F.concat_ws("\t", "line_no", *escaped)).write.mode(
            "append"
        ).text(self.path)

    def records(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        unescapes = [(escape, character) for character, escape in reversed(_ESCAPES)]
        line = F.col("value")
        fields = F.split("value", "\t")
        return (
            reader.text(self.path)
            .filter(~line.startswith("1\t") & ~line.endswith("\t"))
            .select(
                _apply_replacements(fields[1], unescapes).alias("file_name"),
                _apply_replacements(fields[2], unescapes).alias("line_text"),
            )
        )


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
