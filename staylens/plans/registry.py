"""Reports that compare licence numbers: between registry downloads, with listings, among hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.plans import sqltext
from staylens.plans.silver import CLEAN_LISTINGS_SQL, CLEAN_REGISTRY_SQL, silver_registry
from staylens.schemas import REGISTRY_BRONZE

# A registration number with no ASCII letter or digit next to it, in upper-cased text.
BARE_NUMBER = r"(?<![0-9A-Za-z])STR-[0-9]{4}-[0-9A-Z]{6}(?![0-9A-Za-z])"


def registry_ward_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Registration numbers whose ward differs between two raw downloads of the registry.

    The record with the highest ``_id`` stands for its number in each download. Numbers in
    one download only, and numbers without a ward in either, are left out.
    """
    def wards(raw: DataFrame, when: str) -> DataFrame:
        return silver_registry(raw).where(F.col("registration_number").isNotNull()).select(
            "registration_number", F.col("ward_number").alias(f"{when}_ward_number"),
            F.col("ward_name").alias(f"{when}_ward_name"))

    return (wards(earlier, "old").join(wards(later, "new"), "registration_number")
            .where(F.col("old_ward_number") != F.col("new_ward_number")))


def _bare_numbers(c: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(c, F.lit(BARE_NUMBER), F.lit(0)))


def recover_registry_matches(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Inactive listings whose licence text holds a registered number among other characters.

    One row per listing and number, with the newest registry record that holds the number.
    Listings whose whole licence is a registered number are matched already and left out.
    """
    numbers = registry.where(F.col("registration_number").isNotNull())
    held = (numbers.select("_id", "ward_number",
                           F.explode(_bare_numbers(F.col("registration_number"))).alias("bare_number"))
            .groupBy("bare_number")
            .agg(F.max("_id").alias("reg_id"), F.max_by("ward_number", "_id").alias("ward_number")))
    claims = listings.select("listing_id", "str_license",
                             F.explode(_bare_numbers(F.col("str_license"))).alias("bare_number"))
    inactive = claims.join(numbers, F.col("str_license") == F.col("registration_number"), "left_anti")
    return inactive.join(held, "bare_number").select(
        "listing_id", "str_license", "bare_number", "reg_id", "ward_number")


def _one_shorter(c: Column) -> Column:
    """The text itself and every text that is left when one of its characters is taken out."""
    place = F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1)))
    cut = F.transform(place, lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.array_append(cut, c))


def suggest_licence_corrections(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered numbers that one inserted, deleted or replaced character makes of a listing's licence.

    Two texts are one such edit apart only if they share a text of :func:`_one_shorter`, so these are
    joined and only pairs that share one are compared. Each different licence is looked up once,
    however many listings have it. Licences that are registered as they stand are left out.
    """
    numbers = registry.where("registration_number IS NOT NULL").select("registration_number", "ward_number")
    length = F.length("registration_number")
    shortest, longest = (numbers.select(x).scalar() for x in (F.min(length) - 1, F.max(length) + 1))
    licences = listings.select("str_license").where(F.length("str_license").between(shortest, longest)).distinct()
    unknown = licences.join(numbers, F.col("str_license") == F.col("registration_number"), "left_anti")
    pairs = (unknown.select("str_license", F.explode(_one_shorter(F.col("str_license"))).alias("rest"))
             .join(numbers.select("registration_number", "ward_number",
                                  F.explode(_one_shorter(F.col("registration_number"))).alias("rest")), "rest")
             .where(F.levenshtein("str_license", "registration_number", 1) == 1).drop("rest").distinct())
    longer = F.length("str_license") - F.length("registration_number")
    error = F.when(longer < 0, "missing").when(longer > 0, "extra").otherwise("wrong")
    return listings.select("listing_id", "str_license").join(pairs, "str_license").select(
        "listing_id", "str_license", "registration_number", "ward_number", error.alias("error"))


def linked_host_groups(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Hosts that share registered licence numbers, directly or through other hosts.

    Each number links its hosts to the least of them, so a number that many hosts share adds
    one link per host. All hosts of a number are in one group, so a group's numbers are
    counted through that least host.
    """
    registered = registry.select(F.col("registration_number").alias("str_license"))
    claims = (listings.where(F.col("str_license").isNotNull() & F.col("host_id").isNotNull())
              .select("str_license", "host_id").distinct().join(registered, "str_license", "left_semi"))
    first = claims.groupBy("str_license").agg(F.min("host_id").alias("first_host"))
    links = claims.join(first, "str_license").select(F.col("host_id").alias("a"), F.col("first_host").alias("b"))
    members = connected_components(links).select(F.col("node").alias("host_id"),
                                                 F.col("component").alias("group_id"))
    per_host = listings.groupBy("host_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = members.join(per_host, "host_id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_hosts"), F.sum("n").alias("group_listings"))
    licences = (first.join(members, F.col("first_host") == F.col("host_id"))
                .groupBy("group_id").agg(F.count(F.lit(1)).alias("group_licences")))
    return members.join(sizes.join(licences, "group_id"), "group_id").select(
        "host_id", "group_id", "group_hosts", "group_listings", "group_licences")


# ---------------------------------------------------------------- reference SQL

_EARLIER_REGISTRY = f"""
SELECT *, upper(trim(operator_registration_number, ' ')) AS registration_number
FROM ({sqltext.nulled_table("str_reg_earlier", REGISTRY_BRONZE)})
"""

WARD_DRIFT_SQL = f"""
WITH o AS ({_EARLIER_REGISTRY}
  QUALIFY row_number() OVER (PARTITION BY registration_number ORDER BY _id DESC) = 1)
SELECT n.registration_number, o.ward_number AS old_ward_number, o.ward_name AS old_ward_name,
  n.ward_number AS new_ward_number, n.ward_name AS new_ward_name
FROM o JOIN ({CLEAN_REGISTRY_SQL}) n USING (registration_number)
WHERE o.ward_number <> n.ward_number
"""

LINKED_HOSTS_SQL = f"""
WITH RECURSIVE l AS (SELECT host_id, listing_id, str_license FROM ({CLEAN_LISTINGS_SQL})),
c AS (SELECT DISTINCT host_id, str_license FROM l
      WHERE str_license IN (SELECT registration_number FROM ({CLEAN_REGISTRY_SQL})
                            WHERE registration_number IS NOT NULL)),
reach AS (SELECT host_id AS a, host_id AS b FROM c
  UNION SELECT reach.a, y.host_id FROM reach JOIN c x ON x.host_id = reach.b
        JOIN c y ON y.str_license = x.str_license),
m AS (SELECT a AS host_id, min(b) AS group_id FROM reach GROUP BY a HAVING count(*) > 1)
SELECT m.host_id, m.group_id, g.group_hosts, g.group_listings, g.group_licences
FROM m JOIN (SELECT m.group_id, count(DISTINCT m.host_id) AS group_hosts,
    count(DISTINCT l.listing_id) AS group_listings,
    count(DISTINCT c.str_license) AS group_licences
  FROM m JOIN l USING (host_id) LEFT JOIN c USING (host_id) GROUP BY m.group_id) g USING (group_id)
"""
