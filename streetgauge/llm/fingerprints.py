"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    map_from_entries,
    map_values,
    map_zip_with,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from streetgauge.llm.columns import let, text_or_empty

# Thai, kana and ideographs are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\xBF\x{2000}-\x{303F}"
WORD = f"[^{_SEPARATORS}{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"

_POSITION_MASK = 2**31 - 1


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    into: str = "fingerprint",
    *,
    gram_words: int = 4,
    window: int = 8,
) -> DataFrame:
    """Add the fingerprint of ``text`` as the column ``into``, replacing any existing column of that name.

    Every n-gram of ``gram_words`` words is hashed, ignoring case and punctuation. The minimum of each sliding window of
    ``window`` hashes is selected, taking the rightmost on ties. The fingerprint is an array of the selected entries,
    each with a ``position`` (zero-based word index) and a ``hash``. Two texts that share ``gram_words + window - 1``
    consecutive words are guaranteed to share a hash within that passage.

    Text shorter than one window yields one entry, and text that is null or has no words yields none. Rows are processed
    independently: there is no shuffle, the cost is linear in text length, and ids and duplicates have no effect. Empty
    input yields no rows.
    """
    if min(gram_words, window) < 1:
        raise ValueError("gram_words and window must be positive.")
    words = regexp_extract_all(lower(text_or_empty(text)), lit(WORD), 0)
    ngram_hashes = _sliding_reduce(
        transform(words, lambda word: xxhash64(word)), gram_words, xxhash64
    )
    return docs.withColumn(
        into, let(ngram_hashes, lambda hashes: _window_minima(hashes, window))
    )


def likeness(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection = array_intersect(first["hash"], second["hash"])
    union = array_union(first["hash"], second["hash"])
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def shared_marks(first: Column, second: Column) -> Column:
    """Return each shared ``hash`` with its first occurrence in each text (``position`` and ``other_position``)."""

    def build_match(hash_value: Column, left_pos: Column, right_pos: Column) -> Column:
        return when(
            left_pos.isNotNull() & right_pos.isNotNull(),
            _named_struct(position=left_pos, other_position=right_pos, hash=hash_value),
        )

    matches = map_zip_with(
        _first_positions(first), _first_positions(second), build_match
    )
    return sort_array(array_compact(map_values(matches)))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format the entries as ``position:hash``, with each hash truncated to its low 32 bits in hexadecimal."""
    formatted_entries = transform(
        fingerprint,
        lambda entry: concat_ws(
            ":", entry["position"], F.hex(entry["hash"].bitwiseAND(2**32 - 1))
        ),
    )
    return array_join(formatted_entries, " ")


def _window_minima(hashes: Column, window: int) -> Column:
    # Pack the hash's high 33 bits with its inverted position, so a plain minimum picks the rightmost on ties.
    sort_keys = transform(
        hashes,
        lambda hash_value, position: hash_value.bitwiseOR(_POSITION_MASK) - position,
    )
    min_keys = array_distinct(_sliding_reduce(sort_keys, window, least))
    positions = transform(
        min_keys,
        lambda key: (_POSITION_MASK - key.bitwiseAND(_POSITION_MASK)).cast("int"),
    )
    return transform(
        positions,
        lambda position: _named_struct(position=position, hash=get(hashes, position)),
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values, or the whole array if shorter. ``combine`` must ignore nulls.

    Each pass merges two windows into one up to twice as wide, so this takes O(log width) passes.
    """

    def merge_windows(windows: Column, shift: int) -> Column:
        return let(
            windows,
            lambda arr: zip_with(
                arr, F.slice(arr, shift + 1, size(arr)), lambda a, b: combine(a, b)
            ),
        )

    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = merge_windows(values, shift)
        current_width = current_width + shift
    return let(
        values,
        lambda windows: F.slice(
            windows, 1, greatest(size(windows) - (width - 1), lit(1))
        ),
    )


def _first_positions(fingerprint: Column) -> Column:
    def deduplicate_by_hash(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["hash"].eqNullSafe(get(entries, i - 1)["hash"]),
        )

    sorted_entries = sort_array(
        transform(
            fingerprint,
            lambda entry: _named_struct(hash=entry["hash"], position=entry["position"]),
        )
    )
    return map_from_entries(let(sorted_entries, deduplicate_by_hash))


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
