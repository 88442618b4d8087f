"""Test column expressions against plain Python reference results."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql.functions import bit_or, bool_or, col, explode, lit, sequence

from tests.compare import collect_rows
from tests.tables import day
from usagemill.functions import day_bits
from usagemill.functions.columns import concat_key
from usagemill.functions.dates import parse_epoch_millis, to_utc_date, week_start
from usagemill.functions.ratios import format_count, percent_label, ratio, rounded_ratio


def evaluate_expression(spark, expression, texts):
    """Evaluate `expression` with `texts` as the `text` column and return results keyed by input."""
    input_df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return dict(collect_rows(input_df.select("text", expression)))


def test_weeks_start_on_monday(spark):
    expected = {
        "2024-01-01": date(2024, 1, 1),
        "2024-01-07": date(2024, 1, 1),
        "2025-01-01": date(2024, 12, 30),
        "1969-12-28": date(1969, 12, 22),
    }
    assert evaluate_expression(spark, week_start("text"), expected) == expected


def test_iso_strings_default_to_utc_unless_offset_is_given(spark):
    texts = [
        "2024-02-29",
        "1969-12-31T23:59:59",
        "2025-03-09T02:30:00",
        "2024-01-01T00:10:00Z",
        "2024-01-01T00:10:00+05:30",
        "2024-12-31T23:10:00-08:00",
    ]
    parsed = {text: datetime.fromisoformat(text) for text in texts}
    instants = {
        text: dt.replace(tzinfo=dt.tzinfo or UTC) for text, dt in parsed.items()
    }

    assert evaluate_expression(spark, parse_epoch_millis("text"), texts) == {
        text: dt.timestamp() * 1000 for text, dt in instants.items()
    }
    assert evaluate_expression(
        spark, to_utc_date(parse_epoch_millis("text")), texts
    ) == {text: dt.astimezone(UTC).date() for text, dt in instants.items()}


def test_invalid_or_unsupported_date_strings_parse_to_null(spark):
    texts = [
        *(
            "",
            "2024",
            "2023-02-29",
            "2024-04-31",
            "2024-00-10",
            "0000-01-01",
            "2024-1-01",
        ),
        *(
            " 2024-01-01",
            "2024-01-01\n",
            "2024-01-01Z",
            "2024-01-01 10:00:00",
            "17/03/2025",
        ),
        *("2024-01-01T24:00:00", "2024-01-01T10:00:60", "2024-01-01T10:00:00.5"),
        *("2024-01-01T10:00:00+0530", "2024-01-01T10:00:00+05:60"),
    ]
    assert evaluate_expression(
        spark, parse_epoch_millis("text"), texts
    ) == dict.fromkeys(texts)


def test_rounding_matches_decimal_for_small_denominators(spark):
    fractions = spark.range(1, 401).select(
        explode(sequence(lit(0), "id")).alias("part"), col("id").alias("whole")
    )
    results = fractions.select(
        "*",
        rounded_ratio("part", "whole"),
        percent_label("part", "whole"),
        percent_label("part", "whole", places=1),
    )
    for numerator, denominator, rate, label, one_decimal_label in collect_rows(results):
        exact = Decimal(numerator) / Decimal(denominator)
        assert rate == float(exact.quantize(Decimal("0.001"), ROUND_HALF_UP))
        assert label == f"{(100 * exact).quantize(Decimal(1), ROUND_HALF_EVEN)}%"
        assert (
            one_decimal_label
            == f"{(100 * exact).quantize(Decimal('0.1'), ROUND_HALF_EVEN)}%"
        )


def test_zero_divided_by_zero_returns_null(spark):
    results = spark.range(1).select(
        *(f("id", "id") for f in (ratio, rounded_ratio, percent_label))
    )
    assert collect_rows(results) == [(None, None, None)]


def test_format_count_adds_thousands_separators(spark):
    labels = evaluate_expression(
        spark, format_count(col("text").cast("long")), ["0", "999", "1234567"]
    )
    assert list(labels.values()) == ["0", "999", "1,234,567"]


def test_concat_key_is_null_if_any_part_is_null(spark):
    keys = evaluate_expression(
        spark, concat_key("-", lit(date(2024, 1, 1)), "text"), ["a", "", None]
    )
    assert keys == {"a": "2024-01-01-a", "": "2024-01-01-", None: None}


def test_day_bitmasks_support_range_queries_across_blocks(spark):
    start = date(1969, 9, 1)
    active_offsets = sorted(random.Random(1).sample(range(260), 25))
    active_day = explode(lit([day(offset, start) for offset in active_offsets]))
    masks = (
        spark.range(-70, 270)
        .select(col("id").cast("int").alias("offset"), active_day.alias("day"))
        .groupBy("offset", day_bits.day_block("day").alias("block"))
        .agg(bit_or(day_bits.day_bit("day")).alias("days"))
    )
    range_start = lit(start) + col("offset")
    results = masks.groupBy("offset").agg(
        bool_or(
            day_bits.any_day_between("block", "days", range_start, range_start + 4)
        ),
        bool_or(
            day_bits.any_day_between("block", "days", range_start, range_start + 69)
        ),
        bit_or(day_bits.extract_day_mask("block", "days", range_start, 14)),
    )
    for offset, within_5, within_70, mask in collect_rows(results):
        days_ahead = [
            active_offset - offset
            for active_offset in active_offsets
            if active_offset >= offset
        ]
        assert within_5 == any(days < 5 for days in days_ahead)
        assert within_70 == any(days < 70 for days in days_ahead)
        assert mask == sum(1 << days for days in days_ahead if days < 14)
