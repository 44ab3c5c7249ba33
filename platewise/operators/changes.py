"""Bring finished links up to date when snapshots change.

A link depends on all rows of its venue (name and point) and of its establishment (name and point), and on
nothing else. So the rows of both snapshots are compared by these two, and only links of a venue or an
establishment with a changed row are computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linkage import COUNT, DATE, GRADE, INSPECTION_LINK_COLUMNS, LINK_COLUMNS, LINK_KEY, VENUE_LINK_COLUMNS, link_inspections

_VENUE_KEY = ("name", "meta_geo_point_binary")
_ESTABLISHMENT_KEY = ("app_libelle_etablissement", "geores_binary")


def _changed(old: DataFrame, new: DataFrame, key: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Keys whose rows are not the same in both snapshots, repeats and all. Rows are compared by their
    number and the sum of their hashes, so their order makes no difference."""
    def summed(rows: DataFrame, name: str) -> DataFrame:
        content = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        return rows.where(" AND ".join(f"{c} IS NOT NULL" for c in key)).groupBy(*key).agg(F.struct(F.count("*"), content).alias(name))

    both = summed(old, "old").join(summed(new, "new"), list(key), "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*key)


def changed_keys(old_venues: DataFrame, new_venues: DataFrame, old_inspections: DataFrame, new_inspections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changed venues and changed establishments of prepared snapshots."""
    return (_changed(old_venues, new_venues, _VENUE_KEY, VENUE_LINK_COLUMNS),
            _changed(old_inspections, new_inspections, _ESTABLISHMENT_KEY, INSPECTION_LINK_COLUMNS))


def _links_of(links: DataFrame, keys: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
    return links.join(keys.toDF(*columns), list(columns), how).select(*LINK_COLUMNS)


def relink(venues: DataFrame, inspections: DataFrame, changed_venues: DataFrame, changed_establishments: DataFrame) -> DataFrame:
    """The links of the new snapshots that a changed venue or establishment has a part in."""
    touched = link_inspections(venues.join(changed_venues, list(_VENUE_KEY), "left_semi"), inspections)
    others = venues.join(changed_venues, list(_VENUE_KEY), "left_anti")
    return touched.union(link_inspections(others, inspections.join(changed_establishments, list(_ESTABLISHMENT_KEY), "left_semi")))


def split_links(links: DataFrame, changed_venues: DataFrame, changed_establishments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finished links that stay as they are, and those that are to be computed again."""
    of_venue, of_establishment = LINK_KEY[:2], LINK_KEY[2:]
    rest = _links_of(links, changed_venues, of_venue, "left_anti")
    again = _links_of(links, changed_venues, of_venue, "left_semi").union(_links_of(rest, changed_establishments, of_establishment, "left_semi"))
    return _links_of(rest, changed_establishments, of_establishment, "left_anti"), again


def link_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per link that is only in ``new`` ('added'), only in ``old`` ('removed'), or has another
    value in any column ('changed')."""
    side = lambda links, name: links.select(*LINK_KEY, F.struct(*LINK_COLUMNS).alias(name))
    both = side(old, "old").join(side(new, "new"), list(LINK_KEY), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = {"date": DATE, "grade": GRADE, "inspections": COUNT}
    return both.select(*LINK_KEY, change.alias("change"), *(F.col(s)[c].alias(f"{s}_{n}") for n, c in values.items() for s in ("old", "new")))
