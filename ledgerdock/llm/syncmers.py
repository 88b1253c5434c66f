"""Document fingerprints made of closed syncmers (Edgar, PeerJ 2021), over an alphabet of words.

A run of ``k`` words is an anchor if, of all the runs of ``s`` words inside it, the one with the
least hash is its first or its last. That depends on the run alone, so an edit elsewhere neither
adds nor removes it. About 2 in ``k - s + 1`` runs are anchors, and any passage of ``2k - s - 1``
words holds one. Everything here is a column expression of built-in functions: nothing is shuffled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ledgerdock.llm.columns import UNSPACED_SCRIPTS, bind, shingles

KMER_WORDS = 8
SMER_WORDS = 2

# A longer run without white space continues as the next word.
_WORD = rf"[^\s{UNSPACED_SCRIPTS}]{{1,24}}|\S"


def syncmer_anchors(text: Column, k: int = KMER_WORDS, s: int = SMER_WORDS) -> Column:
    """The fingerprint of a whole text: an array of ``position``, in words, and 64-bit ``hash``.

    Case and the kind of white space do not matter. A text too short to hold a syncmer is its own
    single anchor. A null, empty or blank text has none. In a tie, the edge counts as the least.
    """
    if not 0 < s < k:
        raise ValueError("The inner run must be shorter than the k-mer, and not empty.")

    def anchors(inner: Column) -> Column:
        def inside(start: Column) -> list[Column]:
            return [get(inner, start + n) for n in range(k - s + 1)]

        def is_closed(start: Column) -> Column:
            first, *middle, last = inside(start)
            return least(first, last) <= least(*middle, *[lit(2**63 - 1)] * 2)

        def anchor(start: Column, digest: Column) -> Column:
            return struct(start.alias("position"), digest.alias("hash"))

        starts = sequence(lit(0), greatest(size(inner) - (k - s + 1), lit(0)))
        closed = transform(
            F.filter(starts, is_closed),
            lambda start: anchor(start, xxhash64(*inside(start))),
        )
        whole = array(anchor(lit(0), xxhash64(inner)))
        has_words = size(inner) > 0
        return bind(
            closed,
            lambda found: when((size(found) == 0) & has_words, whole).otherwise(found),
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
    return bind(shingles(words, s, xxhash64), anchors)


def format_fingerprint(anchors: Column) -> Column:
    """A fingerprint written out as ``position:hash``, with hexadecimal hashes, space-separated."""
    written = transform(
        anchors, lambda a: concat_ws(":", a["position"], F.hex(a["hash"]))
    )
    return lower(array_join(written, " "))


def likeness(anchors: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes. Two empty fingerprints are alike."""
    ours, theirs = anchors["hash"], other["hash"]
    shared = size(array_intersect(ours, theirs))
    either = size(array_union(ours, theirs))
    return coalesce(try_divide(shared, either), lit(1.0))


def aligned_passages(anchors: Column, other: Column) -> Column:
    """Where two texts run in step, as an array ordered by position in the first.

    Anchors that occur once in each text are paired, and consecutive pairs with the same shift form
    a passage: its ``position``, its ``other_position``, the ``last_position`` of an anchor in it,
    and its number of ``anchors``. Texts that share no such anchor give an empty array.
    """

    def tagged(fingerprint: Column, side: int) -> Column:
        return transform(
            fingerprint, lambda a: array(a["hash"], lit(side), a["position"])
        )

    def pairs(by_hash: Column) -> Column:
        def pair(ours: Column, at: Column) -> Column:
            before, theirs, after = (get(by_hash, at + n) for n in (-1, 1, 2))
            crosses = (ours[0] == theirs[0]) & (ours[1] < theirs[1])
            alone = ~ours[0].eqNullSafe(before[0]) & ~ours[0].eqNullSafe(after[0])
            return when(crosses & alone, array(ours[2], theirs[2] - ours[2]))

        return sort_array(array_compact(transform(by_hash, pair)))

    def passages(paired: Column) -> Column:
        def passage(first: Column, last: Column) -> Column:
            position = paired[first][0]
            shift = paired[first][1]
            return struct(
                position.alias("position"),
                (position + shift).alias("other_position"),
                paired[last][0].alias("last_position"),
                (last - first + 1).alias("anchors"),
            )

        def shift_changes(step: int) -> Column:
            def place(pair: Column, at: Column) -> Column:
                return when(~pair[1].eqNullSafe(get(paired, at + step)[1]), at)

            return array_compact(transform(paired, place))

        return zip_with(shift_changes(-1), shift_changes(1), passage)

    merged = sort_array(concat(tagged(anchors, 0), tagged(other, 1)))
    return bind(bind(merged, pairs), passages)
