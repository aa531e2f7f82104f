"""Feature extraction for the block labeller: each block's tag path, hashed words, length and link density.

Every element on a path contributes hashed features for its tag and the tokens in its names. These are crossed with
ancestor and descendant context to preserve path order: a `sidebar` around the article differs from one inside it.
An element covers a contiguous range of blocks, so its features are emitted once, regardless of nesting depth.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from audiloom.llm.html_blocks import Element, Page
from audiloom.llm.lstm import Sequences
from audiloom.llm.words import Words

WORD_BUCKETS = 32
NEAREST_STEPS = 3

# Semantic HTML tags that mark the main content and its title.
_LANDMARK_TAGS = ("main", "article", "h1")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names such as `x7ad3f` would produce spurious tokens.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*+\d++[A-Za-z][A-Za-z0-9]*"
)


def featurize_pages(pages: Sequence[Page]) -> Sequences:
    """Build one feature sequence per page, with one timestep per block."""
    blocks = [block for page in pages for block in page.blocks]
    words = Words.of(pa.array([block.text for block in blocks], pa.large_string()))
    bucket_indices = (
        words.owners() * WORD_BUCKETS
        + (words.vocabulary_hashes() % WORD_BUCKETS)[words.ids]
    )
    bucket_counts = np.bincount(
        bucket_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    block_stats = [
        np.log1p(np.minimum(words.counts, 90)) / 3,
        words.counts < 5,
        [block.link_share for block in blocks],
    ]
    vectors = np.hstack(
        [bucket_counts / (words.counts[:, None] + 8), np.transpose(block_stats)],
        dtype=np.float32,
    )

    lengths = [len(page.blocks) for page in pages]
    hash_cache, features, block_ranges = {}, [], []
    for page, offset in zip(pages, accumulate(lengths, initial=0)):
        for step, start, end in _steps(page):
            if step not in hash_cache:
                hash_cache[step] = [
                    xxhash.xxh32_intdigest(feature.encode())
                    for feature in step[0](*step[1:])
                ]
            features.append(hash_cache[step])
            block_ranges.append((offset + start, offset + end))
    starts, ends = np.repeat(
        np.array(block_ranges, np.int64).reshape(-1, 2),
        list(map(len, features)),
        axis=0,
    ).T
    spans = _drop_nested_runs(
        np.fromiter(chain.from_iterable(features), np.int64), starts, ends
    )
    return Sequences(vectors, spans, np.array(lengths, np.int64))


def _steps(page: Page) -> Iterator[tuple[tuple, int, int]]:
    """Yield ((feature_fn, *args), start, end) for each element and block, where [start, end) is its block range."""
    text_offsets = list(
        accumulate(
            (len(block.text) * (1 - block.link_share) for block in page.blocks),
            initial=0,
        )
    )
    landmarks_below = dict.fromkeys(page.elements, frozenset())
    for element in reversed(page.elements[1:]):
        if element.tag in _LANDMARK_TAGS or landmarks_below[element]:
            landmarks_below[element.parent] |= landmarks_below[element] | {
                element.tag
            }.intersection(_LANDMARK_TAGS)
    # Names that also appear on an ancestor of the title, such as a page builder's `widget`, are not discriminative.
    title_ancestor_names = {
        name
        for element in page.elements
        if "h1" in landmarks_below[element]
        for name in element.names.split()
    }

    landmark_above = {None: "page"}
    nearest_tags = {None: ()}
    content_root = _find_content_root(page, text_offsets)
    for element in page.elements:
        tag = element.tag
        parent = element.parent
        start = element.first
        end = element.end
        landmark_above[element] = (
            tag if tag in _LANDMARK_TAGS[:-1] else landmark_above[parent]
        )
        if element is content_root:
            yield (
                _content_root_features,
                landmark_above[element],
                landmarks_below[element],
            ), start, end
        nearest_tags[element] = (tag, *nearest_tags[parent][: NEAREST_STEPS - 1])
        share = (
            int(4 * (text_offsets[end] - text_offsets[start]) / (text_offsets[-1] + 1))
            if end - start > 1
            else None
        )
        names = element.names
        if names and title_ancestor_names and not landmarks_below[element]:
            names = " ".join(
                name for name in names.split() if name not in title_ancestor_names
            )
        yield (
            _element_features,
            nearest_tags[element][:2],
            names,
            landmark_above[parent],
            landmarks_below[element],
            share,
        ), start, end
    for index, block in enumerate(page.blocks):
        yield (
            _block_features,
            nearest_tags[block.element],
            block.inline_names,
            landmark_above[block.element],
        ), index, index + 1


def _find_content_root(page: Page, text_offsets: list[float]) -> Element | None:
    """Return the element with the most non-link text, counting its own blocks and its single-block children."""
    text_lengths = Counter()
    for block, (start, end) in zip(page.blocks, pairwise(text_offsets), strict=True):
        element = block.element
        text_lengths[
            element.parent if element.end - element.first == 1 else element
        ] += (end - start)
    return max(text_lengths, key=text_lengths.get, default=None)


def _content_root_features(above: str, below: frozenset) -> Iterator[str]:
    yield f"core within {above} around {'+'.join(sorted(below))}"


def _element_features(
    tags: tuple[str, ...], names: str, above: str, below: frozenset, share: int | None
) -> Iterator[str]:
    tag = tags[0]
    descendant_landmarks = "+".join(sorted(below))
    yield " in ".join(tags)
    yield f"{tag} within {above} around {descendant_landmarks}"
    if share is not None:
        yield f"share {share} around {descendant_landmarks}"
    role = ("title" if "h1" in below else "") + (
        "content" if below - {"h1"} or tag in _LANDMARK_TAGS else ""
    )
    tokens = list(_tokenize_names(names))
    yield f"{tag} around {role} with {'an id' if '#' in names else 'names'} of {min(len(tokens), 2)} words"
    for token in tokens:
        yield f"{token} around {role}"
        yield f"any {token.strip('-')} around {role}"


def _block_features(
    tags: tuple[str, ...], inline_names: str, above: str
) -> Iterator[str]:
    yield f"leaf {tags[0]} within {above}"
    yield from (f"{tag} at {distance}" for distance, tag in enumerate(tags))
    yield from (
        f"any {token.strip('-')} around " for token in _tokenize_names(inline_names)
    )


def _tokenize_names(names: str) -> Iterator[str]:
    """Split names into position-marked tokens, so the `ad` in `ad`, `ad-slot` and `no-ad` gives three distinct ones."""
    for name in _GENERATED_NAME_PATTERN.sub("", names).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for index, word in enumerate(words):
            yield f"{'-' * (index > 0)}{word}{'-' * (index < len(words) - 1)}"


def _drop_nested_runs(
    features: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return (feature, start, end) rows, dropping spans nested in another span of the same feature.

    This keeps nesting depth from inflating a feature's weight.
    """
    spans = np.column_stack([features, starts, ends])[
        np.lexsort([-ends, features << 31 | starts])
    ]
    end_keys = spans[:, 0] << 31 | spans[:, 2]
    return spans[end_keys > np.append(-1, np.maximum.accumulate(end_keys))[:-1]]
