"""Generate labelled training examples for the PII tagger when no annotations are available.

Synthetic PII and hard negatives are injected into corpus texts, so the tagger learns the entities
from the templates and ordinary text from the corpus.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from wellpanel.llm.pii_patterns import Span

# In a template, # is a digit, ^ a hex digit, * a letter or digit, ~ a word, $ a capitalised word
# and & a number up to 255. Each kind is identifiable by either its value format or its context.
_ENTITY_TEMPLATES = {
    "email": (
        ["{}", "mail {}", "<{}>"],
        ["~@~.com", "~.~@~.org", "~.##@~#.~.net", "$_~@~.de"],
    ),
    "ip": (["{}", "from {}", "host {}"], ["&.&.&.&"]),
    "card": (
        ["{}", "card {}"],
        ["#" * 16, "#### #### #### ####", "####-####-####-####"],
    ),
    "phone": (
        ["{}", "Tel. {}"],
        ["+# (###) ###-####", "(###) ###-####", "###-###-####"],
    ),
    "secret": (
        [
            'token = "{}"',
            "api_key={}",
            "secret: {}",
            "password={}",
            "Bearer {}",
            "{}",
            "{}",
        ],
        [
            "^" * 18,
            "^" * 32,
            "^" * 40,
            "^" * 64,
            "#" + "*" * 19,
            "~_#" + "*" * 30,
            "$##****",
        ],
    ),
    "person": (
        [
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
        ]
        + ["Herr {}", "Frau {}", "Monsieur {}", "Madame {}", "Señor {}", "Señora {}"],
        ["$", "$ $"],
    ),
}
# For settings whose value has no digits, only the name distinguishes a credential from an option.
_SECRET_SETTINGS = [
    "password",
    "passwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "access_key",
]
_OTHER_SETTINGS = ["mode", "type", "class", "name", "format", "~", "~", "~_~", "$"]
_SETTING_TEMPLATES = ["{}=|", "{} = |", '{}="|"', '{} = "|"', "{} = '|'", '"{}": "|"']
_SETTING_VALUES = ["~", "~~", "$$$", "~-~-~"]
_HARD_NEGATIVES = [
    *(
        "in 19##",
        "20##",
        "20##-0#-1#",
        "19##-20##",
        "&",
        "&.##",
        "& %",
        "#,###",
        "1#:##",
        "#.#",
    ),
    *(
        "v#.#.#",
        "#.&.#",
        "#.#.#.#.#",
        "page &",
        "order ########",
        "ISBN 978##########",
        "#th",
    ),
    *(
        "commit " + "^" * 40,
        "sha256 " + "^" * 64,
        "md5 " + "^" * 32,
        "~#",
        "& & &",
        "$ $",
        "~@~",
    ),
    *("it is $", "this is $ $", "~ is $", "~ is $ $", "the name of $"),
]
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_ALPHABETS = {
    "#": string.digits,
    "^": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# Matches corpus words that might be real PII and so must not be used as negative examples.
_POSSIBLE_PII = re.compile(r"[0-9@]")
_INSERTIONS_PER_TEXT = 4
_ENDINGS = ["", "", ".", ","]

_Phrase = list[tuple[str, str | None]]


def generate_synthetic_examples(
    base_texts: Sequence[str], n_examples: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with labelled spans, cycling through ``base_texts`` or, if empty, random words."""
    rng = random.Random(0)
    for i in range(n_examples):
        words = base_texts[i % len(base_texts)].split(" ") if base_texts else []
        words += [
            _fill_template(rng.choice(["~", "~", "~,", "~. $"]), rng)
            for _ in range(40 - len(words))
        ]
        phrases = [[(word, None)] for word in words if not _POSSIBLE_PII.search(word)]
        for phrase in _generate_phrases(rng):
            phrases.insert(rng.randint(0, len(phrases)), phrase)
        text, spans = "", []
        for phrase in phrases:
            for part, kind in phrase:
                spans += [Span(kind, len(text), len(text) + len(part))] if kind else []
                text += part
            text += " "
        yield text, spans


def _generate_phrases(rng: random.Random) -> Iterator[_Phrase]:
    """Yield entities in context and hard negatives, plus standalone repeats to train skip edges."""
    for kind in rng.choices(
        [*_ENTITY_TEMPLATES, "person", "person", "secret"], k=_INSERTIONS_PER_TEXT
    ):
        contexts, templates = _ENTITY_TEMPLATES[kind]
        value = _fill_template(rng.choice(templates), rng)
        prefix, suffix = rng.choice(contexts).split("{}")
        yield [(prefix, None), (value, kind), (suffix or rng.choice(_ENDINGS), None)]
        for _ in range(
            rng.choice([0, 0, 0, 1, 1, 2, 5, 20 if kind == "person" else 2])
        ):
            mention = (
                rng.choice([value, *value.split(" ")]) if kind == "person" else value
            )
            mention = mention.upper() if rng.random() < 0.2 else mention
            yield [(mention, kind), (rng.choice(_ENDINGS), None)]
    for template in rng.choices(_HARD_NEGATIVES, k=_INSERTIONS_PER_TEXT):
        yield from [
            [(_fill_template(template + rng.choice(_ENDINGS), rng), None)]
        ] * rng.choice([1, 1, 2])
    for names, kind in ((_SECRET_SETTINGS, "secret"), *[(_OTHER_SETTINGS, None)] * 2):
        name = _fill_template(rng.choice(names), rng)
        prefix, suffix = rng.choice(_SETTING_TEMPLATES).format(name).split("|")
        yield [
            (prefix, None),
            (_fill_template(rng.choice(_SETTING_VALUES), rng), kind),
            (suffix, None),
        ]
    term = _fill_template(rng.choice(["$", "$ $"]) + rng.choice(_ENDINGS), rng)
    yield from [[(term, None)]] * rng.choice([1, 1, 2, 4, 60])
    # Headings and repeated words: consecutive capitalised words alone do not indicate a name.
    template = rng.choice(["$", _fill_template("$", rng)]) + rng.choice(_ENDINGS)
    yield [
        (_fill_template(" ".join([template] * rng.choice([1, 2, 3, 5, 20])), rng), None)
    ]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in "~$":
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            return word.capitalize() if symbol == "$" else word
        return (
            str(rng.randrange(256))
            if symbol == "&"
            else rng.choice(_ALPHABETS.get(symbol, symbol))
        )

    return "".join(map(expand_symbol, template))
