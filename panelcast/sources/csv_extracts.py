"""Reader for untrusted CSV extracts with a header and one record per line. Malformed lines are flagged, not dropped.

Spark's CSV reader does not expose line numbers and silently repairs unescaped quotes, so files are read as text and
each line is validated and parsed independently. Large files are split across tasks as usual.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.functions.parsing import empty_to_null, parse_iso_date, parse_number
from panelcast.session import materialize, stored
from panelcast.sources.archive import extract_file_number
from panelcast.sources.filesystem import require_input

LINE_POSITION = ("file_id", "file_path", "line_no")

# An RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_FOUR_FIELDS = rf"\A{_FIELD}(?:,{_FIELD}){{3}}\z"


class CsvExtracts:
    """A directory of CSV files whose fields map by position to the panel's date, entity, category and value."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: PanelSpec = EMISSIONS
    ) -> None:
        require_input(spark, folder)
        self._spec = spec
        lines = spark.read.text(
            folder, lineSep="\n", pathGlobFilter="*.[cC][sS][vV]"
        ).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("line_id"),
            _strip_carriage_return(F.col("value")).alias("text"),
        )
        # IDs are consecutive within each file split. Checkpoint because a rescan could produce different splits.
        self._lines = materialize(_parse_lines(lines, spec))
        splits = self._lines.groupBy("file_path", "split_start").agg(
            F.min("line_id").alias("first_id"),
            F.count("*").alias("n_lines"),
            F.min_by("is_header", "line_id").alias("starts_with_header"),
        )
        file_window = Window.partitionBy("file_path").orderBy("split_start")
        line_offset = F.sum("n_lines").over(file_window) - F.col("n_lines")
        splits = splits.select(
            extract_file_number("file_path").alias("file_id"),
            "file_path",
            "split_start",
            (line_offset + 1 - F.col("first_id")).alias("id_to_line_no"),
            F.first("starts_with_header").over(file_window).alias("has_valid_header"),
        )
        self._splits = stored(splits, "splits")

    def records(self) -> DataFrame:
        """Return every non-empty line after each file's header row, with its ``line_no`` and typed fields.

        Lines without exactly four well-formed fields are flagged ``is_malformed`` and have all four set to null.
        """
        return (
            self._lines.join(self._splits, ["file_path", "split_start"])
            .withColumn("line_no", F.col("line_id") + F.col("id_to_line_no"))
            .filter((F.col("line_no") > 1) & ~F.col("is_blank"))
            .select(
                *LINE_POSITION, "has_valid_header", "is_malformed", *self._spec.columns
            )
        )

    def files_with_wrong_header(self) -> DataFrame:
        """Return files whose trimmed, lowercased header is not ``date`` followed by the other three panel columns."""
        first_splits = self._splits.filter(F.col("split_start") == 0)
        return first_splits.filter(~F.col("has_valid_header")).select(
            "file_id", "file_path"
        )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _parse_lines(lines: DataFrame, spec: PanelSpec) -> DataFrame:
    text = F.col("text")
    quoted = F.when(
        text.rlike(_FOUR_FIELDS),
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({_FIELD}),")),
    )
    fields = F.when(text.contains('"'), quoted).otherwise(F.split(text, ","))
    is_malformed = ~F.array_size("fields").eqNullSafe(len(spec.columns))
    raw_cols = {
        name: F.when(~is_malformed, _unquote(F.get("fields", i)))
        for i, name in enumerate(spec.columns)
    }
    parsed_cols = {
        "is_blank": text == "",
        "is_header": _is_header(text, spec),
        "is_malformed": is_malformed,
        spec.date: parse_iso_date(spec.date),
        spec.entity: empty_to_null(spec.entity),
        spec.category: empty_to_null(spec.category),
        spec.value: parse_number(spec.value),
    }
    return (
        lines.withColumn("fields", fields)
        .withColumns(raw_cols)
        .withColumns(parsed_cols)
        .drop("text", "fields")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _is_header(text: Column, spec: PanelSpec) -> Column:
    patterns = (
        rf"\s*\Q{name}\E\s*"
        for name in ("date", spec.entity, spec.category, spec.value)
    )
    return text.rlike(
        r"(?iu)\A"
        + ",".join(f'(?:{pattern}|"{pattern}")' for pattern in patterns)
        + r"\z"
    )
