"""Validate raw enrolment records and assign ids for the school's student table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from recordloom.operators.relational import assign_serial_ids
from recordloom.operators.validation import (
    REJECT_REASON,
    ColumnConstraints,
    accepted,
    with_reject_reason,
)
from recordloom.plans.joins import lookup

DEFAULT_GENDER = "male"
MAX_NAME_LENGTH = 50
AGE_RANGE = (0, 255)
STUDENT_CONSTRAINTS = {
    "sid": ColumnConstraints(unsigned=True),
    "sname": ColumnConstraints(not_null=True, max_length=MAX_NAME_LENGTH),
    "sage": ColumnConstraints(not_null=True, between=AGE_RANGE),
    "gender": ColumnConstraints(one_of=("male", "female")),
    "cid": ColumnConstraints(not_null=True, unsigned=True),
}
_REJECT_REASONS = {
    "sid": "bad_sid",
    "sname": "bad_name",
    "sage": "bad_age",
    "gender": "bad_gender",
    "cid": "bad_class",
}


def validate_enrolments(entries: DataFrame) -> DataFrame:
    """Fill in the default gender and add a reject reason. Of valid entries with the same student id, the first wins."""
    with_defaults = entries.withColumn(
        "gender", coalesce("gender", lit(DEFAULT_GENDER))
    )
    reject_conditions = {
        _REJECT_REASONS[name]: constraints.is_broken(name)
        for name, constraints in STUDENT_CONSTRAINTS.items()
    }
    validated = with_reject_reason(with_defaults, reject_conditions)
    first_entries = (
        accepted(validated)
        .filter(col("sid") > 0)
        .groupBy("sid")
        .agg(F.min("entry_id").alias("_holder"))
    )
    reason = coalesce(
        REJECT_REASON, when(col("entry_id") > col("_holder"), "duplicate_sid")
    )
    return (
        lookup(validated, first_entries, "sid")
        .withColumn(REJECT_REASON, reason)
        .drop("_holder")
    )


def assign_student_ids(students: DataFrame) -> DataFrame:
    """Assign the next serial ids, in entry order, to students whose id is 0 or null."""
    has_id = coalesce("sid", lit(0)) != 0
    with_ids = students.filter(has_id)
    return with_ids.unionByName(
        assign_serial_ids(students.filter(~has_id), with_ids, "sid", ["entry_id"])
    )
