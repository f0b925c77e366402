"""Track the identity of ping files across moves and appends.

Every location where a file has been seen is recorded along with its contents. A changed or unknown file is treated as

* a rewrite of the file last seen at its ``location``, unless that file has since been seen elsewhere;
* otherwise, a moved (and possibly appended) known file, if it has the same relative path and all of that file's pings;
* otherwise, a new file.

Matching a file therefore never removes a ping, and same-named files in different directory trees remain distinct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

IDENTITY_SCHEMA = {
    "file_id": "string",
    "anchor": "bigint",
    "seen_in": "int",
    "changed_in": "int",
}

_PING_HASHES_EXPR = "transform(items, ping -> xxhash64(ping)) AS pings"
_IDENTIFYING_PINGS_EXPR = "filter(items, ping -> ping.VEHICLE_ID IS NOT NULL AND ping.OPD_DATE IS NOT NULL AND ping.ACT_TIME >= 0)"


def add_location_and_digest(files: DataFrame) -> DataFrame:
    """Add each file's full path (``location``) and content hash (``digest``). The ``root`` column is optional."""
    location = F.concat_ws(
        "/", *(name for name in ("root", "file_path") if name in files.columns)
    )
    return files.withColumns({"location": location, "digest": F.xxhash64("body")})


def assign_file_identity(
    parsed_files: DataFrame, known_files: DataFrame | None, load_no: int
) -> DataFrame:
    """Add the :data:`IDENTITY_SCHEMA` columns to ``parsed_files`` by matching them against ``known_files``.

    ``parsed_files`` must have a location and digest, and ``known_files`` must already have the identity columns.
    ``seen_in`` is the current load. ``changed_in`` keeps its earlier value if the file has only moved. ``anchor`` is
    the hash of one ping, used as a join key to find this file from any other file that contains that ping.
    """
    anchor = F.expr(
        f"get(transform(slice({_IDENTIFYING_PINGS_EXPR}, 1, 1), ping -> xxhash64(ping)), 0)"
    )
    new_identity = {
        "file_id": F.concat("location", F.lit(f"@{load_no}")),
        "changed_in": F.lit(load_no),
    }
    files = parsed_files.withColumns({"anchor": anchor, "seen_in": F.lit(load_no)})
    if known_files is None:
        return files.withColumns(new_identity)

    last_location = F.max_by(
        "location", F.struct("changed_in", "seen_in", "location")
    ).alias("location")
    rewritten = (
        known_files.groupBy("file_id")
        .agg(last_location)
        .join(parsed_files.select("location"), "location", "left_semi")
    )
    matched = rewritten = checkpoint(rewritten.withColumn("changed_in", F.lit(load_no)))
    if (
        moved := _find_moved_files(
            parsed_files.join(rewritten, "location", "left_anti"), known_files
        )
    ) is not None:
        matched = rewritten.unionByName(moved)
    resolved_identity = {
        name: F.coalesce(name, value) for name, value in new_identity.items()
    }
    return lookup(files, matched, ["location"]).withColumns(resolved_identity)


def _find_moved_files(
    unmatched_files: DataFrame, known_files: DataFrame
) -> DataFrame | None:
    """Find moved files among ``unmatched_files``. Pings of known files are read only if an anchor matches."""
    incoming = unmatched_files.selectExpr(
        "location", "file_path", "digest", _PING_HASHES_EXPR
    )
    ping_hashes = incoming.selectExpr(
        "location", "file_path", "explode(array_distinct(pings)) AS anchor"
    )
    anchors = known_files.selectExpr(
        "location AS earlier_location", "file_path", "anchor"
    )
    candidates = checkpoint(
        ping_hashes.join(anchors, ["file_path", "anchor"]).select(
            "location", "earlier_location"
        )
    )
    if candidates.isEmpty():
        return None
    previous = known_files.selectExpr(
        "location AS earlier_location",
        f"struct(file_id, digest, changed_in, {_PING_HASHES_EXPR}) AS was",
    )
    pairs = candidates.join(incoming, "location").join(previous, "earlier_location")
    rank_expr = "struct(if(digest = was.digest, was.changed_in, NULL) AS changed_in, size(was.pings), was.file_id)"
    supersets = pairs.filter("size(array_except(was.pings, pings)) = 0").groupBy(
        "location"
    )
    return supersets.agg(F.expr(f"max({rank_expr}) AS best")).select(
        "location", "best.file_id", "best.changed_in"
    )
