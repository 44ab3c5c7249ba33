"""Links kept up to date from one pair of snapshots to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import changes as C
from ..operators import linkage as L
from ..operators import staging as S
from ..sources.releases import Release, published
from ..sources.tables import spread


def update_links(spark: SparkSession, venues_raw: DataFrame, inspections_raw: DataFrame, home: str) -> DataFrame:
    """Bring the links published in ``home`` up to date with new snapshots and return what changed.

    The first run links everything. Later ones compare the snapshots with those of the last run and link
    only what a changed row can affect; the result equals a full run. Prepared rows, links and changes
    are published together, so a stopped update is simply made again, and a repeated one changes nothing."""
    known = "intermediate.links" in published(spark, home)
    release = Release(spark, home)
    if known:
        old_venues, old_inspections, old_links = (release.read(f"intermediate.{n}") for n in ("prepared_venues", "prepared_inspections", "links"))
    venues = release.write("intermediate.prepared_venues", S.prepare_venues(S.stage_venues(spread(venues_raw))))
    inspections = release.write("intermediate.prepared_inspections", S.prepare_inspections(S.stage_inspections(spread(inspections_raw))))
    if known:
        changed = [release.write(f"changes.{name}", keys) for name, keys in zip(
            ("venues", "establishments"), C.changed_keys(old_venues, venues, old_inspections, inspections), strict=True)]
        same, before = C.split_links(old_links, *changed)
        after = release.write("changes.relinked", C.relink(venues, inspections, *changed))
        links = same.union(after)
    else:
        links = after = L.link_inspections(venues, inspections)
        before = links.limit(0)
    links = release.write("intermediate.links", links)
    found = release.write("changes.links", C.link_changes(before, after if known else links))
    release.publish()
    return found
