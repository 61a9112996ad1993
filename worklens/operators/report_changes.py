"""What changed between two periods' reports, field by field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators import reports as R

# The columns that identify a row of some report.
KEYS = ("region", "plant", "agent", "category")
# Text fields; all others are numbers or percentage labels.
TEXT_FIELDS = ("main_category", "issue")


def _fields(report: DataFrame, name: str, keys: tuple) -> DataFrame:
    """One row for each field of a report row."""
    def value(column):
        text = F.col(column).cast("string")
        is_text = column in TEXT_FIELDS
        number = F.lit(None) if is_text else F.regexp_replace(text, "%$", "")
        return F.struct(F.lit(column).alias("field"), number.cast("double").alias("number"), (text if is_text else F.lit(None).cast("string")).alias("text"))

    fields = [c for c in report.columns if c not in (*keys, "period")]
    types = {"plant": "bigint"}
    found = [(F.col(k) if k in keys else F.lit(None)).cast(types.get(k, "string")).alias(k) for k in KEYS]
    return report.select("period", F.lit(name).alias("report"), *found, F.inline(F.array(*map(value, fields))))


def report_changes(classified: DataFrame, old: str, new: str) -> DataFrame:
    """Compare the scorecards, category mixes, top plants and inventories of two periods.

    ``classified`` has a column ``period``; rows of other periods than ``old`` and
    ``new`` are left out.  A report row is 'added' or 'removed' if only one period has it.
    Both periods are computed in one plan and meet in one aggregation.
    """
    rows, by = classified.filter(F.col("period").isin(old, new)), ["period", "agent"]
    fields = (_fields(R.scorecard(rows, by), "agent_performance", ("agent",))
              .unionByName(_fields(R.category_mix(rows, by), "category_mix", ("agent",)))
              .unionByName(_fields(R.top_plants(rows, by), "top_plants", ("agent", "plant", "category")))
              .unionByName(_fields(R.inventory(rows, key=by), "inventory", ("region", "plant", "agent"))))
    of = lambda period, column: F.max(F.when(F.col("period") == period, F.col(column)))
    state = (F.when(F.count_if(F.col("period") == old) == 0, "added").when(F.count_if(F.col("period") == new) == 0, "removed").otherwise("kept"))
    return fields.groupBy("report", *KEYS, "field").agg(
        state.alias("row_state"), of(old, "number").alias("old_number"), of(new, "number").alias("new_number"),
        (of(new, "number") - of(old, "number")).alias("change"), of(old, "text").alias("old_text"), of(new, "text").alias("new_text"))
