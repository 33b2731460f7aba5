"""Parse WebVTT caption files into transcript lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.sources.tables import Source, open_tables

_HEADER = "WEBVTT"
_ARROW = "-->"
_PADDING = " \t\r"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
_TIMING = rf"\A{_TIME} {_ARROW} {_TIME}\z"
_BEFORE_TIMING_LINE = rf"\n(?=[^\n]*{_ARROW})"

# (offset, width, milliseconds per unit) for a timestamp's hours, minutes, seconds and milliseconds.
_TIME_FIELDS = ((0, 2, 3_600_000), (3, 2, 60_000), (6, 2, 1000), (9, 3, 1))
_START_AT, _END_AT = 1, 18


def parse_caption_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per spoken line, with its number, timing, speaker and ``passthrough_cols``.

    Each file is split into cues (a timing line and the text that follows it). Timings are attached
    to lines with array functions before exploding, which avoids a window and a shuffle.
    """
    cues = F.transform(F.split("content", _BEFORE_TIMING_LINE), _parse_cue)
    timed_lines = F.flatten(F.transform(cues, _lines_with_timing))
    lines = files.select(
        "file_path",
        *passthrough_cols,
        F.posexplode(timed_lines).alias("index", "spoken"),
    )
    line = F.col("spoken.line")
    timing = F.col("spoken.timing")
    colon_pos = F.instr(line, ":")
    has_speaker = (colon_pos > 0) & ~line.startswith("http")
    return lines.select(
        "file_path",
        *passthrough_cols,
        (F.col("index") + 1).alias("line_no"),
        _parse_milliseconds(timing, _START_AT).alias("start_ms"),
        _parse_milliseconds(timing, _END_AT).alias("end_ms"),
        F.when(has_speaker, _strip(F.substring_index(line, ":", 1))).alias("speaker"),
        F.when(has_speaker, _strip(F.substr(line, colon_pos + 1)))
        .otherwise(line)
        .alias("text"),
    )


def transcript_lines_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse all calls into transcript lines. URLs and lines without a colon have a null speaker."""
    return parse_caption_lines(open_tables(spark, source).call_files)


def _parse_cue(cue: Column) -> Column:
    """Parse a cue into a struct of its ``timing`` (null if malformed) and spoken ``lines``."""
    first_line = _strip(F.substring_index(cue, "\n", 1))
    timing = F.when(first_line.rlike(_TIMING), first_line)
    lines = F.filter(
        F.transform(F.split(cue, "\n"), _strip),
        lambda line: ~line.isin("", _HEADER) & ~line.contains(_ARROW),
    )
    return F.struct(timing.alias("timing"), lines.alias("lines"))


def _lines_with_timing(cue: Column) -> Column:
    timing = cue["timing"].alias("timing")
    return F.transform(cue["lines"], lambda line: F.struct(timing, line.alias("line")))


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(_PADDING))


def _parse_milliseconds(timing: Column, position: int) -> Column:
    return sum(
        F.substring(timing, position + offset, width).cast("long") * ms_per_unit
        for offset, width, ms_per_unit in _TIME_FIELDS
    )
