"""Counterfactual sentence pairs generated by substituting identity terms."""

import random
import re
from collections.abc import Iterator, Sequence

# English identity terms by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("male", "female", "transgender", "cisgender", "nonbinary"),
    ("man", "woman", "boy", "girl", "person"),
    ("men", "women", "boys", "girls", "persons"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "russian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W_]+")


def generate_counterfactual_pairs(
    text: str, terms: Sequence[Sequence[str]], num_swaps: int
) -> Iterator[tuple[str, str]]:
    """Pair each lowercased sentence containing an identity term with `num_swaps` counterfactuals.

    The RNG is seeded with the sentence, so task retries produce the same pairs.
    """
    alternatives = {
        term: [t for t in group if t != term]
        for group in terms
        if group[1:]
        for term in group
    }
    for sentence in SENTENCE.findall(text.lower()):
        words = WORD.findall(sentence)
        if not alternatives.keys().isdisjoint(words):
            choose = random.Random(sentence).choice
            for _ in range(num_swaps):
                swapped = (
                    choose(alternatives[word]) if word in alternatives else word
                    for word in words
                )
                yield " ".join(words), " ".join(swapped)


def generate_mention_pairs(
    text: str, is_toxic: bool, terms: Sequence[Sequence[str]], num_samples: int
) -> Iterator[tuple[str, str]]:
    """Yield pairs that should score equally by injecting identity terms into sampled sentences.

    Labelled texts contain few or no identity terms, so each pair replaces one random word with two
    different terms. A non-toxic sentence stays non-toxic, so it is also paired with its original.
    """
    groups = [group for group in terms if group[1:]]
    rng = random.Random(text)
    sentences = list(filter(WORD.search, SENTENCE.findall(text.lower())))
    for sentence in (
        rng.choices(sentences, k=num_samples) if groups and sentences else ()
    ):
        words = WORD.findall(sentence)
        index, term_pair = rng.randrange(len(words)), rng.sample(rng.choice(groups), 2)
        first, second = (
            " ".join([*words[:index], term, *words[index + 1 :]]) for term in term_pair
        )
        yield first, second
        if not is_toxic:
            yield " ".join(words), first
