"""Generate labelled training examples by injecting synthetic PII into unlabelled corpus passages.

All names, secrets and numbers are randomly generated. Each PII value appears once with a context
cue. Its other mentions have no cue, like the hard negatives, so only a skip edge distinguishes them.
"""

import random
import string

from widesift.llm.pii_features import COPULAS, CONTEXT_KEYWORDS, KEY_PREFIXES
from widesift.llm.pii_patterns import Span, is_card

# Each entry pairs templates that introduce a value with templates for its repeat mentions.
_PII_TEMPLATES = (
    (
        [
            "{title}. {last}",
            "{title} {last}",
            "{greeting} {title}. {last},",
            "{naming}: {last}",
        ],
        ["{last}", "{last}", "{last}'s", "{shouted}"],
    ),
    (
        ["{greeting} {first},", "{closing},\n{first}\n", "{naming} {copula} {first}"],
        ["{first}"],
    ),
    (
        [
            "{title}. {full}",
            "{title} {full}",
            "{greeting} {full},",
            "{closing},\n{full}\n",
            "{naming}: {full}",
            "{naming} {copula} {full}",
            "{full} <{address}>",
            "{address}",
        ],
        ["{first}", "{last}", "{full}"],
    ),
    (
        [
            '{credential} = "{secret}"',
            "{credential}: {secret}",
            "{credential}={secret}",
            '"{credential}": "{secret}"',
            "{credential} {copula} {secret}",
        ],
        ["{secret}", '"{secret}"'],
    ),
    (["{dial}: {phone}", "{dial}. {phone}", "{dial} {phone}"], ["{phone}"]),
    (["{bracketed}", "{dial}: {bracketed}"], ["{bracketed}"]),
    # The regex patterns miss numbers that are directly adjacent to each other.
    (
        ["{key}", "{international} {card}", "{international} {card}", "{card} {card}"],
        ["{key}"],
    ),
)
_HARD_NEGATIVE_TEMPLATES = (
    (["{thing}", "{thing} {place}"], ["{thing}", "{place}", "{thing} {place}"]),
    (["{thing}", "{word}.\n{thing}"], ["{thing}", "{thing}", "{thing}'s", "{acronym}"]),
    (
        ["{heading}", "\n{heading}\n", "{banner}"],
        ["{word}", "{word}", "{heading}", "{banner}"],
    ),
    (
        ["{code}", '{word} = "{code}"', "{word}: {code}", "{word}={code}"],
        ["{code}", '"{code}"'],
    ),
    (["{number}", "{word}: {number}", "({number})"], ["{number}"]),
    (
        [
            "{cue} {word}",
            "{cue}, {word}",
            "{cue} {copula} {word}",
            "{cue} {word} {thing}",
        ],
        ["{thing}"],
    ),
    (
        [
            "{noun}. {thing}",
            "{noun} {word}. {thing}",
            "{word}: {thing}",
            "{copula} {thing}",
        ],
        ["{cue}"],
    ),
)
_PLACEHOLDER_KINDS = {
    **dict.fromkeys(["first", "last", "full", "shouted"], "name"),
    **dict.fromkeys(["phone", "bracketed", "international"], "telephone"),
    **dict.fromkeys(["secret", "key", "card"], "secret"),
}
# In these formats, each # is a placeholder for a digit.
_PHONE_FORMATS = (
    "###-###-####",
    "###.###.####",
    "### ### ####",
    "0## #######",
    "##########",
    "###-####",
)
_NUMBER_FORMATS = (
    "####-##-##",
    "##.##.####",
    "#.##.#",
    "####",
    "###",
    "###,###",
    "####-####",
    "#" * 16,
)
_ALPHABETS = (
    string.hexdigits[:16],
    string.hexdigits.upper(),
    string.ascii_letters + string.digits,
)


def make_example(rng: random.Random, passage: str) -> tuple[str, list[Span]]:
    """Insert synthetic PII and hard negatives into a passage; return the text and its PII spans."""
    words = passage.split(" ") if passage else []
    words += [_random_word(rng) for _ in range(40 - len(words))]
    if rng.random() < 0.7:
        words[0] = words[0].title()
    segments = [[(word, None)] for word in words]
    for intro_templates, mention_templates in [
        *rng.sample(_PII_TEMPLATES, 2),
        *rng.sample(_HARD_NEGATIVE_TEMPLATES, 3),
    ]:
        values = _random_placeholder_values(rng)
        repeats = rng.choices(
            mention_templates, k=rng.choice([0, 0, 0, 1, 1, 2, 3, 6, 14])
        )
        for template in [rng.choice(intro_templates), *repeats]:
            suffix = (
                rng.choice(["", "", "", ",", "."]) if template.endswith("}") else ""
            )
            fragments = []
            for literal, field, _, _ in string.Formatter().parse(template + suffix):
                fragments += [
                    (literal, None),
                    (values.get(field, ""), _PLACEHOLDER_KINDS.get(field)),
                ]
            segments.insert(rng.randint(0, len(segments)), fragments)

    text, spans = "", []
    for fragments in segments:
        for fragment, pii_type in fragments:
            if pii_type:
                spans.append((pii_type, len(text), len(text) + len(fragment)))
            text += fragment
        text += " "
    return text, spans


def _random_placeholder_values(rng: random.Random) -> dict[str, str]:
    first_name, last_name, entity_name, place_name = (
        _random_word(rng).title() for _ in range(4)
    )
    keywords = {
        category: rng.choice([str.title, str.title, str.lower, str.upper])(
            rng.choice(words.split())
        )
        for category, words in CONTEXT_KEYWORDS.items()
    }
    return keywords | {
        "cue": rng.choice(list(keywords.values())),
        "noun": rng.choice(
            [word for category, word in keywords.items() if category != "title"]
        ).lower(),
        "copula": rng.choice(COPULAS.split()),
        "word": _random_word(rng),
        "first": first_name,
        "last": last_name,
        "full": f"{first_name} {last_name}",
        "shouted": last_name.upper(),
        "address": f"{first_name}.{last_name}@example.org".lower(),
        "thing": entity_name,
        "place": place_name,
        "acronym": entity_name.upper(),
        "heading": " ".join(
            _random_word(rng) for _ in range(rng.randint(2, 6))
        ).title(),
        "banner": " ".join(_random_word(rng) for _ in range(rng.randint(2, 6))).upper(),
        "secret": _random_code(rng),
        "code": _random_code(rng),
        "phone": _random_digits(rng, rng.choice(_PHONE_FORMATS)),
        "bracketed": _random_digits(rng, "(###) ###-####"),
        "international": _random_digits(rng, "+# (###) ###-####"),
        "key": rng.choice(KEY_PREFIXES) + "".join(rng.choices(_ALPHABETS[1], k=16)),
        "card": _random_card_number(rng),
        "number": _random_digits(rng, rng.choice(_NUMBER_FORMATS)),
    }


def _random_word(rng: random.Random) -> str:
    letter_groups = ("bdfgjklmnprstvz", "aeiou")
    return "".join(rng.choice(letter_groups[i % 2]) for i in range(rng.randint(3, 10)))


def _random_code(rng: random.Random) -> str:
    return (
        "".join(rng.choices(rng.choice(_ALPHABETS), k=rng.choice([6, 10, 16, 30, 40])))
        + "a7"
    )


def _random_card_number(rng: random.Random) -> str:
    payload = _random_digits(rng, "#" * 15)
    return next(payload + digit for digit in string.digits if is_card(payload + digit))


def _random_digits(rng: random.Random, layout: str) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in layout
    )
