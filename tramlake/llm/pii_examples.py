"""A small labelled dataset for bootstrapping the PII tagger.

All names, addresses, numbers and passwords are synthetic. To improve the tagger, add annotated
lines from your own corpus using the same schema.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

# Value formats for each template slot. Placeholders: # is a digit, ^ an uppercase letter or digit,
# ~ a hexadecimal digit, * any letter or digit, W a capitalised word and w a lowercase word.
FORMATS = {
    "name": ["W W", "W W", "W", "W-W W"],
    "address": [
        "## W Street",
        "# W Road",
        "### W Avenue",
        "## W W Lane",
        "#### W Drive",
    ],
    "birth_date": [
        "##/##/####",
        "####-##-##",
        "##.##.####",
        "## March ####",
        "July #, ####",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ],
    "dialled": ["#### ### ###", "###-####", "##########", "###.###.####"],
    "mail": ["w.##@w#.w.w", "w@w.w", "w.w@w.w", "w [at] w [dot] w", "w (at) w.w"],
    "card": [
        "#" * 16,
        "#" * 15,
        "####-####-####-####",
        "#### #### #### ####",
        "###-##-####",
    ],
    "account": ["DE" + "#" * 20, "#" * 8, "#" * 10, "^^#######"],
    "secret": ["~" * 18, "~" * 32, "~" * 40, "#" + "*" * 11, "w##", "#" + "*" * 23],
    "key": ["KEY" + "^" * 16 + "#", "ABCD#" + "^" * 15],
    "other": [
        "#",
        "##",
        "###",
        "####",
        "#.#",
        "#.#.#",
        "##.##",
        "##:##",
        "##%",
        "$##",
        "#,###",
    ],
    "day": ["####-##-##", "## May ####", "##/##/####"],
    "code": ["~" * 7, "~" * 40, "######", "AB-CD #.#", "v#", "w.w", "w.w", "w.w.w"],
    "files": ["w.w w.w", "w.w w.w w.w", "w.w w.w w.w w.w w.w w.w"],
    "proper": ["W W", "W", "W W W", "W Street"],
}
SLOT_TO_KIND = {
    "name": "name",
    "address": "address",
    "birth_date": "birth_date",
    "phone": "contact",
    "dialled": "contact",
    "mail": "contact",
    "card": "account",
    "account": "account",
    "secret": "secret",
    "key": "secret",
}
PHRASE_TEMPLATES = """
    Mr {name} | Mrs. {name} | Dr. {name} | Ms {name} | Frau {name} | my name is {name}
    Name: {name} | signed by {name} | the passenger {name} | lives at {address} | {address}
    born on {birth_date} | date of birth: {birth_date} | DOB {birth_date} | {phone} | {phone}
    call {dialled} | Phone: {dialled} | Tel. {phone} | {mail} | write to {mail} | {card} | {card}
    card number {card} | account {account} | IBAN: {account} | passport number {account}
    password={secret} | token = "{secret}" | the password is {secret} | API_KEY: {secret} | {key}
    {other} | {other} | Version {other} | route {other} | {proper} {other} | on {day} | {day}
    commit {code} | order {code} | {code} | {proper} | {proper} | the {proper} | in {proper}
    the driver was | a customer | the name of | on the road | call us | your password | the card
    in March | was born in {proper} | we may | never miss the | a token of | no account | {files}
"""


def generate_synthetic_examples(
    spark: SparkSession, per_phrase: int = 24, seed: int = 0
) -> DataFrame:
    """Generate lines of `text` labelled with their PII `spans`. About half contain no PII."""
    rng = random.Random(seed)
    templates = re.split(r"\s*[|\n]\s*", PHRASE_TEMPLATES.strip())
    rows = [
        _generate_example(template, rng)
        for template in templates
        for _ in range(per_phrase)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMA)


def _generate_example(template: str, rng: random.Random) -> dict:
    text = "".join(f"{word} " for word in _generate_filler_words(rng))
    spans = []
    for literal, slot, _, _ in string.Formatter().parse(template):
        text += literal
        value = (
            "".join(_fill_placeholder(char, rng) for char in rng.choice(FORMATS[slot]))
            if slot
            else ""
        )
        if kind := SLOT_TO_KIND.get(slot):
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value
    punctuation = rng.choice(["", "", ",", "."])
    trailing_words = _generate_filler_words(rng)
    if trailing_words and not punctuation and template.endswith("{name}"):
        trailing_words[0] = trailing_words[0].lower()
    return {"text": " ".join([text + punctuation, *trailing_words]), "spans": spans}


def _generate_filler_words(rng: random.Random) -> list[str]:
    cases = rng.choices(
        [str.lower, str.capitalize, str.upper], [14, 5, 1], k=rng.randrange(6)
    )
    suffixes = rng.choices(["", ",", ".", "!", ":"], [24, 3, 4, 1, 1], k=len(cases))
    return [
        case(_fill_placeholder("w", rng)) + suffix
        for case, suffix in zip(cases, suffixes)
    ]


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder in "wW":
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(4, 9)))
        return word.capitalize() if placeholder == "W" else word
    alphabets = {
        "#": string.digits,
        "^": string.ascii_uppercase + string.digits,
        "~": "0123456789abcdef",
        "*": string.ascii_letters + string.digits,
    }
    return rng.choice(alphabets.get(placeholder, placeholder))
