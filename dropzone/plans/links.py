"""Where the symbolic links of a tree lead, worked out from tables of its entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.session import scratch_dir

FILE, FOLDER, OUTSIDE, MISSING, LOOP = "file", "folder", "outside", "missing", "loop"
_LINK = "link"


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    folder = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _step(place: Column, name: Column) -> Column:
    """The path one segment on from ``place``; the file system's root is the empty path."""
    above = F.substring(place, F.lit(1), F.length(place) - F.length(F.substring_index(place, "/", -1)) - 1)
    return F.when(name.isin("", "."), place).when(name == "..", above).otherwise(F.concat(place, F.lit("/"), name))


def _entries(files: DataFrame, links: DataFrame) -> DataFrame:
    """Every entry below the root once: ``rel`` and ``kind``.  A link hides whatever else has its name."""
    named = files.select("rel_path", F.lit(FILE).alias("kind")).union(links.select("rel_path", F.lit(_LINK)))
    parts = F.split("rel_path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    rows = named.select("kind", "rel_path", F.explode(above).alias("rel"))
    kind = F.when(F.col("rel") == F.col("rel_path"), F.col("kind")).otherwise(FOLDER)
    # In the order of the alphabet: file, folder, link.
    return rows.groupBy("rel").agg(F.max(kind).alias("kind"))


def _follow(moving: DataFrame, entries: DataFrame, root: str) -> DataFrame:
    """Walk each row from ``place`` along ``rest``, up to the first link or the end."""
    walk = F.aggregate("rest", F.array("place"), lambda seen, name: F.array_append(seen, _step(F.element_at(seen, -1), name)))
    moving = moving.withColumn("walk", walk)
    seen = moving.select("rel_path", F.posexplode("walk").alias("n", "at")).where(F.startswith("at", F.lit(f"{root}/")))
    seen = seen.select("rel_path", "n", F.substring("at", F.lit(len(root) + 2), F.length("at")).alias("rel"))
    # Only the entries passed are looked up, so the whole tree need not be shuffled.
    known = entries.join(seen.select("rel").distinct(), "rel")
    stops = seen.join(known, "rel", "left").where(~F.col("kind").eqNullSafe(FOLDER))
    stops = stops.groupBy("rel_path").agg(F.min(F.struct("n", "kind", "rel")).alias("stop"))

    end, last, kind = F.element_at("walk", -1), F.size("rest"), F.col("stop.kind")
    inside = (end == root) | F.startswith(end, F.lit(f"{root}/"))
    outcome = (
        F.when(F.col("stop").isNull(), F.when(inside, FOLDER).otherwise(OUTSIDE))
        .when(kind == _LINK, None)
        .when((kind == FILE) & (F.col("stop.n") == last), FILE)
        .otherwise(MISSING)
    )
    left = F.when(kind == _LINK, F.slice("rest", F.col("stop.n") + 1, last)).otherwise(F.col("rest"))
    return moving.join(stops, "rel_path", "left").select(
        "rel_path", end.alias("place"), left.alias("rest"), F.when(kind == _LINK, F.col("stop.rel")).alias("awaits"), outcome.alias("outcome")
    )


def resolve_links(links: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Follow each link to its end, as the file system would but without its limits.

    ``links`` has rel_path and link_target, ``files`` has rel_path, and
    ``root`` is the absolute path of the tree that holds both.  Folders are
    those that the paths imply.  Everything outside the root is taken to
    exist and to be no link.

    Returns rel_path, ``outcome`` and ``final_rel_path``: where a link to a
    file or folder ends below the root ('' for the root itself), else null.
    Outcomes are 'file', 'folder', 'outside', 'missing' (a step leads to
    nothing, or goes on after a file) and 'loop'.  A null or empty target is
    missing; of repeated rows for one link the least target counts.

    Each link is followed up to the next link on its way and waits until that
    one is resolved, so a link is walked once however many lead through it.
    When all that are left wait for each other, they loop.
    """
    links = links.groupBy("rel_path").agg(F.min("link_target").alias("target"))
    entries = _written(_entries(files, links), "entries")
    target = F.coalesce("target", F.lit(""))
    absolute, parts = F.startswith(target, F.lit("/")), F.split("rel_path", "/")
    rows = links.select(
        "rel_path",
        F.when(absolute, "").otherwise(root).alias("place"),
        F.when(absolute, F.split(target, "/")).otherwise(F.concat(F.slice(parts, 1, F.size(parts) - 1), F.split(target, "/"))).alias("rest"),
        F.lit(None).cast("string").alias("awaits"),
        F.when(target == "", MISSING).alias("outcome"),
    )
    rows = _written(rows, "links")
    while True:
        met = rows.select(
            F.col("rel_path").alias("awaits"), F.col("outcome").alias("met"), F.col("place").alias("end"), F.col("awaits").alias("next"), F.col("rest").alias("next_rest")
        )
        left = rows.where("outcome is null").join(met, "awaits", "left")
        goes_on = F.col("awaits").isNull() | F.col("met").isNotNull() & (F.col("met") != MISSING)
        moved = _follow(left.where(goes_on).select("rel_path", F.coalesce("end", "place").alias("place"), "rest"), entries, root)
        # A link that ends where another one does waits for what that one waits for, which halves long chains.
        skips = F.col("next").isNotNull() & (F.size("rest") == 0)
        still = left.where(~goes_on).select(
            "rel_path", "place", F.when(skips, F.col("next_rest")).otherwise(F.col("rest")).alias("rest"),
            F.when(skips, F.col("next")).otherwise(F.col("awaits")).alias("awaits"), F.col("met").alias("outcome"),
        )
        changed = moved.withColumn("moved", F.lit(True)).unionByName(still.withColumn("moved", F.col("outcome").isNotNull()))
        ended = rows.where("outcome is not null").withColumn("moved", F.lit(False))
        changed = _written(ended.select(*changed.columns).unionByName(changed), "links")
        rows = changed.drop("moved")
        if changed.where("moved").isEmpty():
            break
    outcome = F.coalesce("outcome", F.lit(LOOP))
    below = F.substring("place", F.lit(len(root) + 2), F.length("place"))
    return rows.select("rel_path", outcome.alias("outcome"), F.when(outcome.isin(FILE, FOLDER), below).alias("final_rel_path"))
