"""A document quality classifier that attends over all passages and learns which ones determine the label."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.attention import GatedAttention
from cabstand.llm.corpus import (
    broadcast_if_small,
    document_id,
    select_keyed_texts,
    sanitized_text,
)
from cabstand.llm.labels import build_labelled_examples
from cabstand.llm.passages import NUM_FEATURES, encode_passages
from cabstand.llm.words import lengths_to_offsets, slice_text_batches
from cabstand.operators.joins import create_lookup_df
from cabstand.scratch import Workspace


@dataclass(frozen=True)
class QualityClassifier:
    """Gated attention over passages of up to `passage_words` words."""

    network: GatedAttention
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        passage_words: int = 64,
        max_documents: int = 10_000,
        max_passages: int = 150_000,
        steps: int = 600,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on document-level labels, as resolved by `build_labelled_examples`.

        The network is fitted on a random sample of at most `max_documents` whole documents and `max_passages` total
        passages, at 200 bytes per passage. If no documents are labelled, every score is 0.5.
        """
        with Workspace(docs.sparkSession) as workspace:
            sample_key = F.xxhash64(F.lit(seed), "doc.version")
            examples = (
                build_labelled_examples(docs, labels)
                .withColumn("ticket", sample_key)
                .orderBy("ticket")
                .limit(max_documents)
            )
            texts = select_keyed_texts(docs).join(
                broadcast_if_small(workspace.store(examples)), "doc"
            )
            sample = _collect_within_budget(
                workspace.store(
                    _encode_bags(texts, passage_words).dropDuplicates(["ticket"])
                ),
                max_passages,
            )
        bags = [
            np.frombuffer(bag, np.float32).reshape(-1, NUM_FEATURES)
            for bag in sample["bag"].to_pylist()
        ]
        initial_network = GatedAttention.untrained(NUM_FEATURES, seed=seed)
        return cls(
            initial_network.trained(bags, sample["label"].to_numpy(), steps, seed),
            passage_words,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the positive-class `score` in [0, 1] and per-passage `attention` weights for each row.

        The score depends only on the text, which is never truncated. Null texts and texts with no words are scored
        as a single empty passage.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                passages, passage_counts = encode_passages(
                    batch["text"], self.passage_words
                )
                output = self.network.forward(passages, passage_counts)
                attention = pa.ListArray.from_arrays(
                    lengths_to_offsets(passage_counts),
                    output.weights.astype(np.float32),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": output.scores,
                        "attention": attention,
                    }
                )

        texts = docs.select(document_id(), sanitized_text().alias("text"))
        return texts.mapInArrow(
            score_batches, "doc_id long, score double, attention array<float>"
        )

    def to_json(self) -> str:
        return json.dumps(
            {
                "network": [layer.tolist() for layer in self.network],
                "passage_words": self.passage_words,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> QualityClassifier:
        state = json.loads(text)
        return cls(
            GatedAttention(*map(np.array, state["network"])), state["passage_words"]
        )


def _encode_bags(texts: DataFrame, passage_words: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            passages, passage_counts = encode_passages(batch["text"], passage_words)
            bags = [
                bag.tobytes()
                for bag in np.split(passages, lengths_to_offsets(passage_counts)[1:-1])
            ]
            yield pa.record_batch(
                {
                    "ticket": batch["ticket"],
                    "label": batch["label"],
                    "size": passage_counts,
                    "bag": bags,
                }
            )

    return texts.select("ticket", "label", "text").mapInArrow(
        encode_batches, "ticket long, label int, size long, bag binary"
    )


def _collect_within_budget(bags: DataFrame, max_passages: int) -> pa.Table:
    """Collect the materialized bags in `ticket` order, skipping any that would push the total over `max_passages`."""
    selected_keys, remaining_budget = [], max_passages
    for sample_key, size in sorted(bags.select("ticket", "size").collect()):
        if size <= remaining_budget:
            selected_keys.append([sample_key])
            remaining_budget -= size
    return (
        bags.join(
            create_lookup_df(bags.sparkSession, selected_keys, "ticket long"), "ticket"
        )
        .toArrow()
        .sort_by("ticket")
    )
