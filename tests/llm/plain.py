"""Pure-Python reference implementations of the corpus operators, for small in-memory tables."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def k_means(
    rows: Sequence[tuple], k: int, rounds: int
) -> tuple[list, list[tuple[int, int]]]:
    """Run k-means and return the centroids and a (squared distance, cluster) pair per row."""

    def assign_clusters() -> list[tuple[int, int]]:
        return [
            min(
                (sum((x - y) ** 2 for x, y in zip(v, c)), i)
                for i, c in enumerate(centroids)
            )
            for _, v in rows
        ]

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in sorted_rows[:k]]
    for _ in range(rounds):
        members = defaultdict(list)
        for (_, cluster), (_, vector) in zip(assign_clusters(), rows):
            members[cluster].append(vector)
        for cluster, vectors in members.items():
            centroids[cluster] = [
                sum(values) // len(vectors) for values in zip(*vectors)
            ]
    return centroids, assign_clusters()


def extract_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def group_spelling_variants(
    words: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) rows by enumerating single-character edits."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = defaultdict(set)
    for word in counts:
        edits = (
            word[:i] + char + word[i + 1 :]
            for i in range(len(word))
            for char in [*alphabet, ""]
        )
        for other in set(filter(counts.get, edits)) - {word}:
            neighbours[word].add(other)
            neighbours[other].add(word)
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in neighbours
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


class KneserNey:
    """Dictionary-backed interpolated Kneser-Ney model. Sequences are left-padded with None."""

    def __init__(
        self, sequences: Iterable[Sequence], order: int, discount: float
    ) -> None:
        self.order = order
        self.discount = discount
        self.after = defaultdict(Counter)
        ngrams = [ngram for sequence in sequences for ngram in self.grams(sequence)]
        for _ in range(order):
            for ngram in ngrams:
                self.after[ngram[:-1]][ngram[-1]] += 1
            ngrams = [ngram[1:] for ngram in set(ngrams)]

    def grams(self, sequence: Sequence) -> list[tuple]:
        padded = [None] * (self.order - 1) + list(sequence)
        return [tuple(padded[i : i + self.order]) for i in range(len(sequence))]

    def probability(self, ngram: tuple, base_prob: Callable[[object], float]) -> float:
        lower_order_prob = (
            self.probability(ngram[1:], base_prob)
            if ngram[1:]
            else base_prob(ngram[-1])
        )
        counts = self.after.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discount_mass = sum(min(count, self.discount) for count in counts.values())
        return (
            max(counts[ngram[-1]] - self.discount, 0) + discount_mass * lower_order_prob
        ) / counts.total()
