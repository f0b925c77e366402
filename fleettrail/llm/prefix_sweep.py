"""A sort-merge range join of keys with the prefixes that they start with, made of built-in functions.

In sorted order, the keys that start with a prefix form one interval, and any two such intervals are nested or apart.
So one sweep over interval ends and keys, with a stack of the open intervals, finds all prefixes of every key. Nothing
is broadcast and no pair is tested, so both sides may be of any size.

Every prefix on the stack is a prefix of the current key, so its length and tag identify it. The stack is therefore
held as one bit for each combination of the two: a push adds the bit and a pop subtracts it. That makes the sweep a
running sum, which is computed in parallel slices with the stack carried over the cuts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.expressions import typed_literal
from fleettrail.operators.ordering import Ordering, running_sum
from fleettrail.session import checkpoint

_BITS_PER_WORD = 62
_BOUNDARY, _PROBE = 0, 1


def find_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For rows of ``(key, row)`` and of ``(prefix, tag)``, each ``row`` with the ``stack`` of its key's prefixes.

    The stack lists ``(prefix, tag)`` from the outermost, shortest prefix inwards. Keys, prefixes and tags are non-null
    strings, ``row`` is of any type, and there should be few different tags. Repeated prefixes count once.
    """
    sized = prefixes.select(
        "prefix", F.struct(F.length("prefix").alias("length"), "tag").alias("level")
    ).distinct()
    known = [
        level.asDict()
        for (level,) in sorted(sized.select("level").distinct().collect())
    ]
    levels = typed_literal(known, "array<struct<length: int, tag: string>>")
    words = [f"stack_{word}" for word in range(len(known) // _BITS_PER_WORD + 1)]

    # No UTF-8 text has the byte FF, so a prefix followed by it sorts after all of its keys and before any other.
    ends = F.expr(
        "stack(2, binary(prefix), 1, concat(binary(prefix), X'FF'), -1) AS (at, sign)"
    )
    boundaries = sized.select(
        (F.array_position(levels, F.col("level")) - 1).cast("int").alias("bit"), ends
    )
    change = f"sign * shiftleft(1L, bit % {_BITS_PER_WORD})"
    changes = [
        f"if(bit DIV {_BITS_PER_WORD} = {number}, {change}, 0) AS {word}"
        for number, word in enumerate(words)
    ]
    boundaries = boundaries.selectExpr(
        "at", f"{_BOUNDARY} AS kind", "0L AS tiebreak", *changes
    )
    # The tiebreak lets cuts fall between the probes of one very frequent key.
    points = probes.selectExpr(
        "binary(key) AS at", f"{_PROBE} AS kind", "xxhash64(row) AS tiebreak", "row"
    )
    events = (
        points.unionByName(boundaries, allowMissingColumns=True)
        .fillna(0, words)
        .withColumn("sweep", F.lit(0))
    )
    events = checkpoint(events)

    order = Ordering(["sweep"], ["at", "kind", "tiebreak"]).sliced_for(
        events, events.count()
    )
    swept = order.annotate(
        events, **{f"{word}_now": running_sum(F.col(word)) for word in words}
    )
    bits = F.array(*(f"{word}_now" for word in words))

    def is_open(_: Column, bit: Column) -> Column:
        return (
            F.getbit(bits[(bit / _BITS_PER_WORD).cast("int")], bit % _BITS_PER_WORD)
            == 1
        )

    def spelled_out(level: Column) -> Column:
        return F.struct(
            F.left(F.col("at").cast("string"), level.length).alias("prefix"),
            level.tag.alias("tag"),
        )

    stack = F.transform(F.filter(levels, is_open), spelled_out)
    return swept.filter(F.col("kind") == _PROBE).select("row", stack.alias("stack"))
