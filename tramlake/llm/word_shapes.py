"""Word-shape features for the PII tagger, such as `Aaaa` or `000-0000`.

Only a few cue words, such as titles, are kept verbatim.
"""

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from tramlake.llm.workers import character_table, code_points

# Words that often appear next to PII, grouped by the kind of data they indicate.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau madame monsieur",
    "naming": "name named surname signed passenger customer driver",
    "street": "street road avenue lane drive boulevard square",
    "birth": "born birth birthday dob",
    "month": """january february march april may june
        july august september october november december""",
    "calling": "call phone telephone tel mobile fax",
    "account": "account card iban passport ssn",
    "secret": "password passphrase token secret api_key apikey",
    "mail": "[at] (at) [dot] (dot)",
}
CUES = {word: cue for cue, cue_words in CUE_WORDS.items() for word in cue_words.split()}
CUE_FORMS = {
    form: form
    for word in CUES
    for cased in (word, word.capitalize(), word.upper())
    for form in (f"{cased}{suffix}".encode() for suffix in ("", ".", ",", ":"))
}

# Word delimiters in addition to whitespace, so that a key=value pair splits into two words.
SEPARATORS = '="<>|'
TRAILING_PUNCTUATION = ".,;:!?'*#$%&"
SHAPES = bytes.maketrans(
    (string.ascii_letters + string.digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)


def lines_of(text: bytes) -> list[bytes]:
    """Split a text into lines of one byte per character, with placeholders for non-ASCII ones."""
    return (
        character_table(_ascii_placeholder, np.uint8)
        .take(code_points(text))
        .tobytes()
        .split(b"\n")
    )


def extract_word_forms(line: bytes) -> Iterator[bytes]:
    """Return the shape of each word, or the word itself if it is a cue word."""
    return map(CUE_FORMS.get, line.split(), line.translate(SHAPES).split())


def find_word_spans(line: bytes) -> list[tuple[int, int]]:
    """Return the start and end offsets of each word, excluding trailing punctuation."""
    return [
        (
            match.start(),
            match.start()
            + len(match[0].rstrip(TRAILING_PUNCTUATION.encode()) or match[0]),
        )
        for match in re.finditer(rb"[^ ]+", line)
    ]


@lru_cache(maxsize=4096)
def describe(form: bytes) -> tuple[str, ...]:
    """Extract the features of a word form."""
    if not form:
        return ("edge",)
    word = form.decode().rstrip(TRAILING_PUNCTUATION)
    shape = word.encode().translate(SHAPES).decode()
    n_digits = word.count("0")
    short_shape = re.sub(r"(.)\1+", r"\1", shape[:64])
    features = [
        "word",
        f"outline={short_shape[:8]}",
        f"holds={''.join(sorted(set(shape)))}",
        f"closed={form.decode()[len(word) :][:1]}",
    ]
    if n_digits:
        features += [
            "number",
            f"digits={min(n_digits, 17)}",
            f"length={min(len(word) // 4, 6)}",
        ]
    if form in CUE_FORMS:
        features.append(f"cue={CUES[word.lower()]}")
    return tuple(features)


def _ascii_placeholder(character: str) -> int:
    if character != "\n" and (character.isspace() or character in SEPARATORS):
        return ord(" ")
    if character.isascii():
        return ord(character)
    if character.isalpha():
        return ord("Q" if character.isupper() else "q")
    return ord("0" if character.isdigit() else "~")
