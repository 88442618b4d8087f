"""Predict day-30 churn from a member's first two weeks of activity."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    log2,
    shiftright,
    sqrt,
    struct,
    when,
)

from usagemill.adoption.weekly import build_usage_day_masks
from usagemill.functions.columns import all_not_null, coalesce_zero
from usagemill.functions.dates import date_literal
from usagemill.functions.day_bits import extract_day_mask
from usagemill.members import FIRST_WEEK_DAYS, MEMBER_COLUMNS, SEGMENT_COLUMNS
from usagemill.retention.windows import DAY_30, build_activity_masks
from usagemill.storage.workspace import materialize

OBSERVATION_DAYS = 14
REGULARIZATION = 0.01

# Plans and channels are feature-hashed, so unseen categories need no special handling.
_NUM_HASH_BUCKETS = 128


def predict_churn_risk(
    members: DataFrame,
    daily_metrics: DataFrame,
    events: DataFrame,
    today: date | None,
    score_from: date,
) -> DataFrame:
    """Predict churn `risk` for signups on or after `score_from`, training on earlier signups.

    `churned` is the observed label, or null until the member's day-30 window has ended.
    """
    numeric_features = _early_activity_features()
    examples = materialize(
        _build_early_history(members, daily_metrics, events, today).withColumns(
            numeric_features
        ),
        "churn-examples",
    )
    hasher = FeatureHasher(
        inputCols=list(SEGMENT_COLUMNS),
        outputCol="listed",
        numFeatures=_NUM_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "listed"], outputCol="features"
    )
    vectors = assembler.transform(hasher.transform(examples))

    should_score = col("signup_date") >= date_literal(score_from)
    labeled = vectors.filter(~should_score & all_not_null("churned"))
    training = labeled.select("features", col("churned").cast("double").alias("label"))
    scored = _with_risk_score(vectors.filter(should_score), training)
    return scored.select("member_id", "signup_date", "churned", "risk")


def _with_risk_score(vectors: DataFrame, training: DataFrame) -> DataFrame:
    n_labeled, n_churned = training.agg(count("*"), count_if(col("label") == 1)).first()
    if n_churned in (0, n_labeled):
        # Training needs both classes, so fall back to the Laplace-smoothed churn rate.
        return vectors.withColumn("risk", lit((n_churned + 1) / (n_labeled + 2)))
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training)
    return model.transform(vectors).withColumn(
        "risk", vector_to_array(col("probability"))[1]
    )


def _early_activity_features() -> dict[str, Column]:
    """Return model inputs for usage breadth, overall and second-week frequency, and recency."""
    numeric_features = {"feature_breadth": log1p("n_features")}
    for mask in ("active", "used"):
        numeric_features |= {
            f"{mask}_days": bit_count(mask),
            f"{mask}_second_week": sqrt(bit_count(shiftright(mask, FIRST_WEEK_DAYS))),
            f"{mask}_until": log2(col(mask) + 1),
        }
    return numeric_features


def _build_early_history(
    members: DataFrame, daily_metrics: DataFrame, events: DataFrame, today: date | None
) -> DataFrame:
    """Return each member's earliest signup, early `active` and `used` day masks and churn label."""
    signup_date = col("signup_date")
    signups = (
        members.filter(all_not_null("member_id", "signup_date"))
        .groupBy("member_id")
        .agg(F.min(struct("signup_date", *SEGMENT_COLUMNS)).alias("first"))
        .select("member_id", "first.*")
    )
    # After the union, activity rows are identified by a null `feature`.
    masks = build_activity_masks(daily_metrics).unionByName(
        build_usage_day_masks(events), allowMissingColumns=True
    )
    is_activity = col("feature").isNull()
    early_mask = extract_day_mask("block", "days", signup_date, OBSERVATION_DAYS)
    is_retained = bool_or(is_activity & DAY_30.is_hit(signup_date))
    return (
        signups.join(masks, "member_id", "left")
        .groupBy(*MEMBER_COLUMNS)
        .agg(
            coalesce_zero(bit_or(when(is_activity, early_mask))).alias("active"),
            coalesce_zero(bit_or(when(~is_activity, early_mask))).alias("used"),
            count_distinct(when(early_mask != 0, col("feature"))).alias("n_features"),
            when(DAY_30.has_ended(today), ~is_retained).alias("churned"),
        )
    )
