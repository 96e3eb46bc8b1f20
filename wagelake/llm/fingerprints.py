"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a vector of LANES integers, and a fingerprint is their sum modulo 2**32 in
each lane (after Bellare and Micciancio, 1997). Fingerprints are therefore independent of paragraph order,
and can be updated incrementally by adding and subtracting the paragraphs that changed. Accidental
collisions are negligible, but the vectors are too short to resist a deliberate collision attack.

A fingerprint is an ``array<long>``. All expressions use only Spark's built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.inputs import sanitize_text

LANES = 64
LANE_BITS = 32
# Bit width of the signed integer that a paragraph adds to each lane.
_TERM_BITS = 16
_MASK = (1 << LANE_BITS) - 1
_DIGITS = LANE_BITS // 4


def _zero_fingerprint() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), LANES)


def _normalize_newlines(text: Column | str) -> Column:
    return F.replace(sanitize_text(text), F.lit("\r"), F.lit("\n"))


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text, treating each non-empty line as a paragraph.

    Every occurrence of a paragraph counts. Null or newline-only text yields all zeros.
    """
    paragraphs = F.array_remove(F.split(_normalize_newlines(text), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_paragraph(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc,
            lambda total, lane: total
            + F.shiftright(F.xxhash64(lane, digest), 64 - _TERM_BITS),
        )

    return F.aggregate(
        digests,
        _zero_fingerprint(),
        add_paragraph,
        lambda acc: F.transform(acc, lambda x: x.bitwiseAND(_MASK)),
    )


def add(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of two fingerprints."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(_MASK))


def subtract(left: Column, right: Column) -> Column:
    """Return the fingerprint ``left`` with the paragraphs of ``right`` removed."""
    return F.zip_with(left, right, lambda a, b: (a - b).bitwiseAND(_MASK))


def update_for_splice(
    stored: Column,
    text: Column | str,
    start: Column,
    length: Column,
    replacement: Column | str,
) -> Column:
    """Update a text's ``stored`` fingerprint for an edit that replaces ``length`` code points at ``start``.

    Only the affected paragraphs are hashed: their old versions are subtracted and their new versions added.
    Positions are zero-based, and the span is clamped to the end of the text. Null texts are treated as empty,
    and null or negative numbers as 0, so the edit may be a plain insertion or deletion.
    """

    def apply_splice(edit: Column) -> Column:
        full_text = edit["text"]
        num_bytes = F.octet_length(edit["text"])
        offset, span_length = (
            F.least(F.greatest(edit[name], F.lit(0)), num_bytes).cast("int")
            for name in ("start", "length")
        )
        prefix = F.substring_index(F.left(full_text, offset), "\n", -1)
        suffix = F.substring_index(
            F.substr(full_text, offset + span_length + 1), "\n", 1
        )
        deleted = F.concat(prefix, F.substr(full_text, offset + 1, span_length), suffix)
        inserted = F.concat(prefix, sanitize_text(replacement), suffix)
        return add(subtract(stored, fingerprint(deleted)), fingerprint(inserted))

    # Bind these to a lambda argument so Spark evaluates them once rather than at every reference.
    edit_struct = F.struct(
        _normalize_newlines(text).alias("text"),
        start.alias("start"),
        length.alias("length"),
    )
    return F.transform(F.array(edit_struct), apply_splice)[0]


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, that two fingerprints have in common.

    The vectors of different paragraphs are nearly orthogonal, so ``2 a.b / (a.a + b.b)`` estimates the
    Dice coefficient, to within about ``1 / sqrt(LANES)``. Equal fingerprints return 1, even if empty.
    """

    def to_signed(lane: Column) -> Column:
        return F.shiftright(F.shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS).cast(
            "double"
        )

    def dot(u: Column, v: Column) -> Column:
        products = F.zip_with(u, v, lambda a, b: to_signed(a) * to_signed(b))
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    dice = F.try_divide(2 * dot(left, right), dot(left, left) + dot(right, right))
    return F.when(left == right, 1.0).when(
        left != right, F.least(F.greatest(dice, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(value: Column) -> Column:
    return F.lower(
        F.array_join(
            F.transform(value, lambda lane: F.lpad(F.hex(lane), _DIGITS, "0")), ""
        )
    )


def from_hex(hex_string: Column) -> Column:
    starts = F.sequence(F.lit(1), F.lit(LANES * _DIGITS), F.lit(_DIGITS))
    lanes = F.transform(
        starts,
        lambda start: F.conv(F.substring(hex_string, start, _DIGITS), 16, 10).cast(
            "long"
        ),
    )
    return F.when(hex_string.isNotNull(), lanes)


def with_fingerprint(
    docs: DataFrame, text_column: str = "text", output_column: str = "fingerprint"
) -> DataFrame:
    """Add or replace a column with the fingerprint of each row's full text, without a shuffle.

    Null text is treated as empty, and duplicate rows get equal fingerprints. Other columns pass through, and
    empty input returns no rows.
    """
    return docs.withColumn(output_column, fingerprint(text_column))


def apply_edits(
    stored: DataFrame, edits: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Incrementally update stored (id, ``fingerprint``) rows without reading the original texts.

    ``edits`` contains the id and the ``inserted`` and ``deleted`` paragraphs as text, either of which may be
    null. A document may have any number of edits, in any order; they are partially aggregated before the
    shuffle. An unknown id starts from empty text. The result has one row per id, including null.
    """
    delta = subtract(fingerprint("inserted"), fingerprint("deleted"))
    base_fingerprints = stored.select(id_column, "fingerprint").distinct()
    return aggregate_fingerprints(
        base_fingerprints.unionByName(
            edits.select(id_column, delta.alias("fingerprint"))
        ),
        id_column,
    )


def aggregate_fingerprints(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the combined ``fingerprint`` of each group, such as a source or a whole corpus.

    Null fingerprints are ignored. Without keys the result is a single row, all zeros if the input is empty.
    """
    lane_sums = [
        F.sum(F.col("fingerprint")[lane].cast("decimal(20,0)")) for lane in range(LANES)
    ]
    reduced = [
        F.coalesce((total % (1 << LANE_BITS)).cast("long"), F.lit(0))
        for total in lane_sums
    ]
    return df.groupBy(*keys).agg(F.array(*reduced).alias("fingerprint"))
