"""Deduplicate runs of consecutive lines across a corpus, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from usagemill.llm.documents import (
    WORD_PATTERN,
    doc_id,
    select_texts_with_id,
    hint_shuffle_hash,
    deduplicate_by_id,
    stored,
)
from usagemill.llm.suffixes import (
    build_lcp_array,
    find_lcp_intervals,
    build_suffix_array,
)

MIN_LINES = 1


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove repeated runs of at least `min_lines` lines, keeping the first occurrence.

    Occurrences are ordered by `doc_id`, then by position in the document. Text is split on line
    feeds and lines are compared by 64-bit hash. Blank lines are ignored for matching and preserved.
    Runs may overlap, never span documents, and are matched against the original input. By default a
    single line counts as a run, so only the first occurrence of each line is kept.

    Returns `docs` with the deduplicated `text`, the zero-based line numbers in `removed_lines`, and
    the corresponding maximal `repeated_runs`. Each run has `first_line`, `n_lines`, `copies` (its
    occurrence count in the corpus) and `kept_in` (the document with its first occurrence).

    Null text stays null. Rows are deduplicated by id; rows with a null id are excluded from
    matching and returned with their text unchanged. Existing columns with the same names are
    overwritten, and empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    docs = deduplicate_by_id(docs).drop("removed_lines", "repeated_runs")
    suffixes_df = build_suffix_array(build_line_sequences(select_texts_with_id(docs)))
    duplicates_df = _find_duplicate_lines(
        suffixes_df, _find_repeated_runs(build_lcp_array(suffixes_df), min_lines)
    )

    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed_lines")
    deduped_text = array_join(
        transform(kept_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    text = col("document.text").cast("string")
    has_duplicates = col("removed_lines").isNotNull()
    new_text = when(has_duplicates, deduped_text).otherwise(text)
    return (
        docs.select(doc_id(), struct("*").alias("document"))
        .join(hint_shuffle_hash(stored(duplicates_df, "line-runs")), "doc_id", "left")
        .withColumn("lines", when(has_duplicates, split(text, "\n")))
        .withColumn("document", col("document").withField("text", new_text))
        .select(
            "document.*",
            _coalesce_empty_array("removed_lines"),
            _coalesce_empty_array("repeated_runs"),
        )
    )


def build_line_sequences(texts_df: DataFrame) -> DataFrame:
    """Explode non-blank lines into `doc_id`, `pos` (among them), `line_no` and `symbol` (hash)."""

    def hash_line(line: Column, line_no: Column) -> Column:
        entry = struct(line_no.alias("line_no"), xxhash64(line).alias("symbol"))
        return when(line.rlike(WORD_PATTERN), entry)

    lines = array_compact(transform(split("text", "\n"), hash_line))
    return texts_df.select("doc_id", posexplode(lines)).select("doc_id", "pos", "col.*")


def _find_repeated_runs(lcp_df: DataFrame, min_lines: int) -> DataFrame:
    """Return the repeated prefixes for each suffix `rank`, one per column, longest first.

    Single-line repeats are computed separately. Otherwise, an isolated duplicate of a run's first
    line would truncate the run to that line.
    """

    def find_repeats(min_length: int, column_name: str) -> DataFrame:
        repeat = struct("shared", "copies", "earliest").alias(column_name)
        return find_lcp_intervals(lcp_df, min_length).select("rank", repeat)

    multiline_df = find_repeats(max(min_lines, 2), "longer")
    if min_lines > 1:
        return multiline_df
    # Materializing forces a shuffle before the next join, so a skewed `rank` key can be split.
    return stored(
        multiline_df.join(find_repeats(1, "single"), "rank", "right"), "repeats"
    )


def _find_duplicate_lines(suffixes_df: DataFrame, repeats_df: DataFrame) -> DataFrame:
    """Return `removed_lines` and `repeated_runs` for each document that contains duplicates."""

    def repeat_if_duplicate(column_name: str) -> Column:
        return when(
            struct("doc_id", "pos") > col(f"{column_name}.earliest"), col(column_name)
        )

    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run = struct(
        col("line_no").alias("first_line"),
        col("repeat.shared").alias("n_lines"),
        col("repeat.copies").alias("copies"),
        col("repeat.earliest.doc_id").alias("kept_in"),
    )
    maximal_run = when(col("end") > col("covered"), run)
    return (
        suffixes_df.join(repeats_df, "rank", "left")
        .withColumn(
            "repeat",
            coalesce(*map(repeat_if_duplicate, repeats_df.drop("rank").columns)),
        )
        .withColumn("end", coalesce(col("pos") + col("repeat.shared"), lit(0)))
        .withColumn("covered", coalesce(F.max("end").over(preceding_window), lit(0)))
        .filter(greatest("end", "covered") > col("pos"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("line_no")).alias("removed_lines"),
            sort_array(collect_list(maximal_run)).alias("repeated_runs"),
        )
    )


def _coalesce_empty_array(column_name: str) -> Column:
    return coalesce(column_name, array()).alias(column_name)
