"""Splittable CSV parsing, so that multiple tasks can read a large file in parallel.

Records end with LF or CRLF, which may be mixed. A quote is special only at the start of a cell, and
a quoted cell may contain commas, line breaks and doubled quotes. Empty lines between records are
skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from assayfold.runtime import materialize

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'

_SPLIT_KEYS = ["file", "split"]


def split_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    regex_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CELL_PATTERN})"), 1
    )
    return F.when(record.contains('"'), regex_cells).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    content = F.regexp_replace(cell, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header, which all files must share, and each data ``record`` with its ``position``.

    A first pass checks whether each line can be treated as a record, which avoids a shuffle.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("place"),
    )
    text = _strip_trailing_cr(F.col("line"))
    header_row = lines.filter(text != "").select(text, _parse_header(text)).first()
    if header_row is None:
        raise ValueError(f"{path} has no header")
    lines_by_file = lines.filter(text != "").groupBy("file")
    needs_full_parse = (F.count_if(text == header_row[0]) != 1) | F.bool_or(
        _has_unclosed_quote(F.col("line"))
    )
    if (
        lines_by_file.agg(needs_full_parse.alias("irregular"))
        .filter("irregular")
        .isEmpty()
    ):
        data_lines = lines.filter(~text.isin("", header_row[0]))
        return header_row[1], data_lines.select(
            _record_position(), text.alias("record")
        )

    records = _merge_multiline_records(lines)
    headers = (
        records.filter("number = 0")
        .select(_parse_header(F.col("record")))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(f"the files in {path} differ in their header")
    return headers[0][0], records.filter("number > 0").drop("number")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records and assign each a zero-based ``number`` within its file.

    Whether a split starts inside quotes depends on the preceding splits. Each split is therefore
    evaluated for both cases, and a prefix scan over one summary row per split picks the right one.
    """
    line = F.col("line")
    split_window = _cumulative_window(_SPLIT_KEYS, "place")
    resets_state = line.contains('"') & (
        _has_unclosed_quote(line) == _has_unclosed_quote(F.concat(F.lit('"'), line))
    )
    transitions = lines.withColumns(
        {"flips": _has_unclosed_quote(line).cast("int"), "resets": resets_state}
    )
    line_states = _with_quote_state(transitions, split_window)

    def ends_record(initial_state: Column) -> Column:
        return (_inside_quotes(initial_state) == 0) & (_strip_trailing_cr(line) != "")

    record_counts = {
        f"ends{state}": F.count_if(ends_record(F.lit(state))).over(split_window)
        for state in (0, 1)
    }
    line_states = materialize(line_states.withColumns(record_counts), "csv-lines")

    split_totals = [
        F.max_by(name, "place").alias(name)
        for name in ("flips", "resets", *record_counts)
    ]
    file_window = _cumulative_window(["file"], "split")
    starts_in_quotes = F.col("entered")
    n_record_ends = F.when(starts_in_quotes == 1, F.col("ends1")).otherwise(
        F.col("ends0")
    )
    prev_split_state = F.lag("flips", 1, 0).over(
        Window.partitionBy("file").orderBy("split")
    )
    split_states = (
        _with_quote_state(
            line_states.groupBy(*_SPLIT_KEYS).agg(*split_totals), file_window
        )
        .withColumn("entered", prev_split_state)
        .select(
            *_SPLIT_KEYS,
            "entered",
            (F.sum(n_record_ends).over(file_window) - n_record_ends).alias("earlier"),
        )
    )
    record_number = (
        F.col("earlier") + n_record_ends - ends_record(starts_in_quotes).cast("int")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(_record_position(), "line")))
    return (
        line_states.join(materialize(split_states, "csv-splits"), _SPLIT_KEYS)
        .filter(ends_record(starts_in_quotes) | (_inside_quotes(starts_in_quotes) == 1))
        .groupBy("file", record_number.alias("number"))
        .agg(sorted_lines.alias("pieces"))
        .select(
            "number",
            F.col("pieces")[0]["position"].alias("position"),
            _strip_trailing_cr(F.array_join("pieces.line", "\n")).alias("record"),
        )
    )


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions over a cumulative window.

    Each transition may first reset the state to outside quotes, and may then toggle it.
    """
    with_flip_counts = transitions.withColumn("n_flips", F.sum("flips").over(window))
    flips_before_reset = F.max(
        F.when(F.col("resets"), F.col("n_flips") - F.col("flips"))
    ).over(window)
    flip_parity = (F.col("n_flips") - F.zeroifnull(flips_before_reset)) % 2
    return with_flip_counts.withColumns(
        {"flips": flip_parity, "resets": flips_before_reset.isNotNull()}
    ).drop("n_flips")


def _inside_quotes(initial_state: Column) -> Column:
    return (F.col("flips") + F.when(F.col("resets"), 0).otherwise(initial_state)) % 2


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _parse_header(header: Column) -> Column:
    return F.transform(split_cells(header), unquote)


def _record_position() -> Column:
    return F.struct(*_SPLIT_KEYS, "place").alias("position")


def _cumulative_window(partition_keys: list[str], order_column: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
