"""Compute effective privileges from a log of grants and revokes. This reports access but does not enforce it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    get,
    lit,
    max_by,
    split,
    when,
)

from recordloom.plans.joins import join_many_to_many
from recordloom.plans.lineage import materialize

PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "RULE")
ALL_PRIVILEGES = "ALL"
EVERYONE = "PUBLIC"
GROUP_MARK = "@"

_GRANT_URL_PATTERN = (
    rf"\A/grants/[^/]+/({'|'.join([*PRIVILEGES, ALL_PRIVILEGES])})/[^/]+\z"
)
_MEMBER_URL_PATTERN = r"\A/members/[^/]+/[^/]+\z"
_GRANT_SOURCE_COLUMNS = ("is_direct", "via_group", "via_public")


def parse_grant_log(requests: DataFrame) -> DataFrame:
    """Parse the requests that grant or revoke a privilege: ``/grants/OBJECT/PRIVILEGE/GRANTEE``."""
    return _parse_request_log(
        requests, "/grants/", _GRANT_URL_PATTERN, "object_name", "privilege", "grantee"
    )


def parse_membership_log(requests: DataFrame) -> DataFrame:
    """Parse the requests that add or remove a group member: ``/members/GROUP/USER``."""
    return _parse_request_log(
        requests, "/members/", _MEMBER_URL_PATTERN, "grantee", "user_name"
    )


def effective_grants(grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per tenant, user, object and effective privilege, with direct, group and public source flags."""
    privilege = col("privilege")
    grantee = col("grantee")
    latest_state = max_by("is_given", "request_id").alias("is_given")
    privileges = when(
        privilege == ALL_PRIVILEGES, array(*map(lit, PRIVILEGES))
    ).otherwise(array(privilege))
    exploded_grants = grants.withColumn("privilege", explode(privileges))
    grants = materialize(
        exploded_grants.groupBy("tenant_id", "grantee", "object_name", "privilege").agg(
            latest_state
        )
    )
    memberships = memberships.groupBy("tenant_id", "grantee", "user_name").agg(
        latest_state
    )

    is_group = grantee.startswith(GROUP_MARK)
    direct_grants = grants.filter(~is_group & (grantee != EVERYONE)).withColumn(
        "user_name", grantee
    )
    users = (
        direct_grants.select("tenant_id", "user_name")
        .union(memberships.select("tenant_id", "user_name"))
        .distinct()
    )
    members = memberships.filter(col("is_given") & is_group).drop("is_given")
    members = materialize(
        members.unionByName(users.withColumn("grantee", lit(EVERYONE)))
    )
    inherited_grants = grants.filter(
        col("is_given") & (is_group | (grantee == EVERYONE))
    )
    user_grants = join_many_to_many(
        members, inherited_grants, ["tenant_id", "grantee"]
    ).unionByName(direct_grants.filter("is_given"))

    source_conditions = (
        ~is_group & (grantee != EVERYONE),
        is_group,
        grantee == EVERYONE,
    )
    source_flags = (
        bool_or(condition).alias(name)
        for name, condition in zip(_GRANT_SOURCE_COLUMNS, source_conditions)
    )
    return user_grants.groupBy(
        "tenant_id", "user_name", "object_name", "privilege"
    ).agg(*source_flags)


def _parse_request_log(
    requests: DataFrame, prefix: str, pattern: str, *segment_names: str
) -> DataFrame:
    url = col("request_url")
    method = col("http_method")
    is_change = col("tenant_id").isNotNull() & method.isin("PUT", "DELETE")
    entries = requests.filter(is_change & url.startswith(prefix) & url.rlike(pattern))
    segment_cols = (
        get(split(url, "/"), position).alias(name)
        for position, name in enumerate(segment_names, start=2)
    )
    return entries.select(
        "request_id", "tenant_id", (method == "PUT").alias("is_given"), *segment_cols
    )
