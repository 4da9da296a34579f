"""Portal catalog lookups: find a feed's resource by search term, then by its
exact title.  The catalog is a listing of a few hundred resources saved as a
table, so these are filters over one small scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Search terms and exact resource titles of the two feeds the data pull reads.
HOSPITAL_SEARCH_TERMS = ("covid-19", "hospitals by county")
HOSPITAL_TITLE = "Statewide Covid-19 Hospital County Data"
WASTEWATER_SEARCH_TERMS = ("covid-19", "wastewater")
WASTEWATER_TITLE = "Wastewater Surveillance, California"

FEEDS = {
    "hospital": (HOSPITAL_SEARCH_TERMS, HOSPITAL_TITLE),
    "wastewater": (WASTEWATER_SEARCH_TERMS, WASTEWATER_TITLE),
}


def search_catalog(catalog: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Resources whose name contains each term, case ignored; one stacked
    list per term, so a resource matching two terms appears twice."""
    lists = [
        catalog.where(F.lower("name").contains(term.lower())).select(
            F.lit(term).alias("term"), "id", "name", "url")
        for term in terms
    ]
    out = lists[0]
    for other in lists[1:]:
        out = out.unionByName(other)
    return out


def resolve_resource(catalog: DataFrame, terms: tuple[str, ...], title: str) -> DataFrame:
    """Stacked search results whose name is exactly ``title``."""
    return search_catalog(catalog, terms).where(F.col("name") == title).select("id", "url")


def resolve_feeds(catalog: DataFrame) -> DataFrame:
    """``(dataset, id, url)`` for the hospital and the wastewater feed."""
    parts = [
        resolve_resource(catalog, terms, title).select(F.lit(dataset).alias("dataset"), "id", "url")
        for dataset, (terms, title) in FEEDS.items()
    ]
    return parts[0].unionByName(parts[1])
