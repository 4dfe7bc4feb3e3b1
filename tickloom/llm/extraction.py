"""Extract the main text of web pages with a recurrent block labeller.

A page is represented as a sequence of leaf text blocks, each encoded as a feature vector of its tag
path and hashed words. A bidirectional LSTM labels each block as main content or boilerplate, using
the whole page as context (Leonhardt, Anand and Khosla, 2020). The model has a small, fixed size and
is broadcast, so pages are scanned without a shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import lstm
from tickloom.llm.batches import lengths_to_offsets, per_text, make_struct_array
from tickloom.llm.columns import with_struct_fields
from tickloom.llm.html_blocks import (
    BLOCK_TAGS,
    NUM_CUES,
    FURNITURE,
    NAME_BUCKETS,
    Block,
    parse_blocks,
)
from tickloom.llm.layouts import SyntheticPageGenerator, labelled_by_markup
from tickloom.llm.sampling import sample_texts, sample_keys
from tickloom.llm.words import split_words
from tickloom.sources.scratch import materialize

WORD_BUCKETS = 64
HIDDEN_SIZE = 16
TRAINING_STEPS = 400
SYNTHETIC_PAGES = 1_000

# Maximum blocks per training page; longer pages lose their middle. Inference uses all blocks.
TRAINING_BLOCKS = 64

_PATH_BYTES = (2 * len(BLOCK_TAGS) + NAME_BUCKETS + NUM_CUES + 7) // 8
_OWN_TAG_BITS = {tag: 1 << i for i, tag in enumerate(BLOCK_TAGS, len(BLOCK_TAGS))}


def fit_block_labeller(
    pages_df: DataFrame, max_pages: int = 500, max_bytes: int = 16 << 20
) -> lstm.Weights:
    """Train a block labeller on `html` sampled by `page_id`, up to `max_pages` and `max_bytes`.

    Sampled pages are labelled from their markup where it identifies the article. Synthetic pages
    built from the sample's words cover layouts without such markup, so training succeeds even on
    an empty DataFrame.
    """
    sampled_ids_df = F.broadcast(sample_keys(pages_df.select("page_id"), max_pages))
    sample_df = materialize(
        pages_df.join(sampled_ids_df, "page_id", "left_semi").select("html"),
        "sampled-pages",
    )
    html_rows = (
        sample_texts(sample_df, "html", max_pages, max_bytes)
        .select("ticket", "text")
        .collect()
    )
    parsed_pages = [parse_blocks(html) for _, html in sorted(html_rows)]
    generator = SyntheticPageGenerator(
        [word for page in parsed_pages for b in page for word in b.text.split()]
    )
    labelled_pages = [generator.page() for _ in range(SYNTHETIC_PAGES)]
    labelled_pages += filter(None, map(labelled_by_markup, parsed_pages))
    sequences = []
    for blocks, labels in labelled_pages:
        indices = np.arange(len(blocks))
        is_head_or_tail = np.minimum(indices, indices[::-1]) < TRAINING_BLOCKS // 2
        sequences.append(
            (
                featurize_blocks([blocks])[is_head_or_tail],
                np.array(labels)[is_head_or_tail],
            )
        )
    return lstm.train(sequences, HIDDEN_SIZE, TRAINING_STEPS)


def extract_main_text(pages_df: DataFrame, labeller: lstm.Weights) -> DataFrame:
    """Add the main `text` of each page's full `html`, along with `n_blocks` and `n_kept`.

    Main-content blocks are joined with single spaces, in page order. `text` is an empty string if
    the HTML is null, empty or has no main content. Input columns with these names are replaced.
    """
    broadcast_labeller = pages_df.sparkSession.sparkContext.broadcast(labeller)

    def extract(html_docs: list[str]) -> pa.Array:
        parsed_pages = [parse_blocks(html) for html in html_docs]
        block_counts = np.array([len(blocks) for blocks in parsed_pages])
        is_main = (
            lstm.compute_logits(
                broadcast_labeller.value, featurize_blocks(parsed_pages), block_counts
            )
            > 0
        )
        page_masks = np.split(is_main, lengths_to_offsets(block_counts)[1:-1])
        main_texts = [
            [b.text for b in compress(*page)] for page in zip(parsed_pages, page_masks)
        ]
        return make_struct_array(
            text=list(map(" ".join, main_texts)),
            n_blocks=block_counts,
            n_kept=list(map(len, main_texts)),
        )

    return with_struct_fields(
        pages_df, per_text(extract, "html", "text string, n_blocks long, n_kept long")
    )


def featurize_blocks(pages: Sequence[list[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block.

    Each row holds the tag path bits, normalised hashed word counts, the log-scaled word count and
    the output of `_compute_layout_features`.
    """
    blocks = [block for page in pages for block in page]
    encoded_paths = b"".join(map(_encode_tag_path, blocks))
    path_bits = np.unpackbits(np.frombuffer(encoded_paths, np.uint8)).reshape(
        len(blocks), 8 * _PATH_BYTES
    )
    words = split_words([block.text for block in blocks])
    flat_indices = words.texts * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).astype(
        np.int64
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    word_counts = words.per_text[:, None]
    layout_features = np.array(
        [row for page in pages for row in _compute_layout_features(page)]
    ).reshape(-1, 5)
    features = [
        path_bits,
        bucket_counts / (word_counts + 4),
        np.log1p(word_counts) / 2 - 1,
        layout_features,
    ]
    return np.concatenate(features, axis=1, dtype=np.float32)


def _encode_tag_path(block: Block) -> bytes:
    element = block.element
    tag_bits = element.tags | _OWN_TAG_BITS.get(element.tag, 0)
    return (
        (tag_bits << NAME_BUCKETS | element.names) << NUM_CUES | element.cues
    ).to_bytes(_PATH_BYTES)


def _compute_layout_features(page: list[Block]) -> list[tuple]:
    """Compute five layout features for each block.

    These are its link density, its container's fraction of the page's prose, whether it is inside
    the container with the most prose, whether its container differs from the previous block's, and
    the change in depth.
    """
    prose_lengths = Counter()
    for text, link_density, element in page:
        if not element.cues & FURNITURE:
            prose_lengths[element.container] += len(text) * (1 - link_density)
    total_length = prose_lengths.total() + 1
    in_main_container = {
        None: False,
        max(prose_lengths, key=prose_lengths.get, default=None): True,
    }
    features = []
    for (_, link_density, element), (_, _, prev_element) in zip(page, page[:1] + page):
        uncached, ancestor = [], element.container
        while ancestor not in in_main_container:
            uncached.append(ancestor)
            ancestor = ancestor.container
        in_main_container.update(dict.fromkeys(uncached, in_main_container[ancestor]))
        container_changed = element.container is not prev_element.container
        depth_delta = max(-1, min(1, (element.depth - prev_element.depth) / 2))
        features.append(
            (
                link_density,
                prose_lengths[element.container] / total_length,
                in_main_container[ancestor],
                container_changed,
                depth_delta,
            )
        )
    return features
