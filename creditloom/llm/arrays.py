"""NumPy helpers for tasks. A batch of texts is one flat array of values and the offsets that divide it."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from one slice to stay in the processor's cache.
SLICE_BYTES = 2**17
ROW_OVERHEAD = 64

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_SPAN_BATCH_SIZE = 2**15
_LOW_32_MASK = np.uint64(2**32 - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable ``argsort`` of unsigned 64-bit values, and much faster where their upper bits look random.

    The lower bits carry each value's place through a plain sort. A second sort mends the rare misorder.
    """
    low = np.uint64(2 ** len(hashes).bit_length() - 1)
    tagged = hashes & ~low
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low
    order = tagged.view(np.int64)
    ordered = hashes[order]
    return (
        order
        if (ordered[:-1] <= ordered[1:]).all()
        else order[np.argsort(ordered, kind="stable")]
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges ``[start, start + length)``, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets that divide rows into runs of equal ones."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each piece in ascending order, and their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    first = run_start_mask(values)
    first[offsets[offsets < len(values)]] = True
    return values[first], lengths_to_offsets(first)[offsets]


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to at most the limit plus their last item."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The length of each string or binary value in bytes; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary values, and their offsets. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of valid strings, and their offsets. Null is empty."""
    points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per piece, holding the raw bytes of its values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpacked(blobs: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that :func:`packed` was given."""
    data, offsets = flatten_bytes(blobs)
    return data.copy().view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """One list per piece."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_uint64(data: np.ndarray, order: str = "<") -> np.ndarray:
    """For each position, the eight bytes from there on as an integer, with zeros past the end."""
    return np.ndarray(
        len(data),
        f"{order}u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def find_word_spans(
    offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the maximal runs of bytes marked ``in_word`` within each text."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[:-1] & in_word[1:]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    return starts, np.flatnonzero(in_word & ~joined[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each non-empty span."""
    chunks = sliding_uint64(data)

    def chunk_hashes(positions: np.ndarray, left: np.ndarray) -> np.ndarray:
        unused = (64 - 8 * np.minimum(left, 8)).astype(np.uint64)
        return mix((chunks[positions] << unused) + mix(left.astype(np.uint64)))

    def whole_hashes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = chunk_hashes(starts, lengths)
        long = np.flatnonzero(lengths > 8)
        if len(long):
            further = (lengths[long] - 1) // 8
            skipped = 8 * concat_ranges(np.ones_like(further), further)
            rest = chunk_hashes(
                np.repeat(starts[long], further) + skipped,
                np.repeat(lengths[long], further) - skipped,
            )
            hashes[long] += np.add.reduceat(rest, lengths_to_offsets(further)[:-1])
        return hashes

    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), _SPAN_BATCH_SIZE):
        block = slice(first, first + _SPAN_BATCH_SIZE)
        hashes[block] = whole_hashes(starts[block], lengths[block])
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash of the ``width`` values from each position on, with zeros past the end.

    Hashes of neighbouring blocks are combined by doubling, which rolls all positions at once.
    """
    count = len(values)
    blocks = np.zeros(count + width - 1, np.uint64)
    blocks[:count] = values
    hashes, covered, size = None, 0, 1
    while True:
        shift = np.uint64(pow(GOLDEN_RATIO_64, size, 2**64))
        if width & size:
            part = blocks[covered : covered + count]
            hashes = part if hashes is None else hashes * shift + part
            covered += size
        if covered == width:
            return mix(hashes)
        blocks = blocks[:-size] * shift + blocks[size:]
        size *= 2


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """For each position, whether the ``width`` values from there on lie within one piece."""
    inside = np.ones(offsets[-1], bool)
    tails = np.minimum(np.diff(offsets), width - 1)
    inside[concat_ranges(offsets[1:] - tails, tails)] = False
    return inside


def shingle_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each piece's runs of ``width`` non-zero values, in order. A shorter piece is one shingle."""
    lengths = np.diff(offsets)
    missing = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if missing.any():
        values = np.insert(values, np.repeat(offsets[1:], missing), 0)
        lengths = lengths + missing
    hashes = rolling_hashes(values, width)[
        valid_window_mask(lengths_to_offsets(lengths), width)
    ]
    return hashes, lengths_to_offsets(np.maximum(lengths - width + 1, 0))


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the least of the next ``width`` hashes lies; the rightmost of equal ones.

    Hashes are ordered by their upper 32 bits, which leaves the lower ones to carry the position.
    """
    keys = np.full(len(hashes) + width - 1, 2**64 - 1, np.uint64)
    keys[: len(hashes)] = (hashes | _LOW_32_MASK) - np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (~keys & _LOW_32_MASK).view(np.int64)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by the keys so that none splits a group; each comes with its group offsets."""
    held = None
    for batch in batches:
        if batch.num_rows:
            held = batch if held is None else pa.concat_batches([held, batch])
            offsets = run_offsets(*(held[key].to_numpy() for key in keys))
            if len(offsets) > 2:
                yield held.slice(0, offsets[-2]), offsets[:-1]
                held = held.slice(offsets[-2])
    if held is not None:
        yield held, np.array([0, held.num_rows])
