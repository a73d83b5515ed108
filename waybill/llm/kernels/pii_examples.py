"""Synthetic examples for training the PII tagger when no hand-labelled data is available.

Each passage is generated text with one entity identifiable by a context cue or its format, plus
further mentions identifiable only by similarity to it. Hard negatives resemble PII but are not.
"""

import random
import string
from typing import NamedTuple

from waybill.llm.kernels.patterns import Span

# Phrases that precede each entity type, in English, German, French and Spanish.
CONTEXT_CUES = {
    "name": (
        "my name is |Name: |Mr. |Mr |Mrs. |Ms. |Dr. |Dr |Prof. |Dear |signed by |written by |"
        "please contact |Regards,\n|Herr |Frau |mein Name ist |Monsieur |Madame |je m'appelle |"
        "Señor |Señora |me llamo "
    ).split("|"),
    "telephone": (
        "Tel. |Tel: |phone |phone: |call |call me at |call me on |mobile: |fax: |Telefon: |"
        "téléphone : |teléfono: "
    ).split("|"),
    "identifier": (
        "SSN |SSN: |social security number |passport |passport number |account number |IBAN |"
        "IBAN: |Kontonummer |numéro de compte |DNI "
    ).split("|"),
}
# Template placeholders: # is a digit, ? is an uppercase letter and * is a lowercase word.
CONTEXT_DEPENDENT_FORMATS = {
    "telephone": [
        "0### #######",
        "0# ## ## ## ##",
        "### ### ###",
        "###-####",
        "##########",
    ],
    "identifier": [
        "?########",
        "########?",
        "#########",
        "??## #### #### #### #### ##",
    ],
}
UNAMBIGUOUS_FORMATS = {
    "telephone": ["(###) ###-####", "###-###-####", "###.###.####"],
    "identifier": ["###-##-####"],
    "mailbox": [
        "* [at] * [dot] com",
        "*.* [at] * [dot] org",
        "*(at)*.de",
        "* (at) * (dot) net",
    ],
}
HARD_NEGATIVE_FORMATS = (
    "#|##|###|####|#####|######|#########|##########|################|#.#|#.#.##|##.##|#,###|"
    "####-##-##|##/##/####|##:##|####-####|###-###|(####)|### ###|?##|??-####|???|#*##*#*###|"
    "?? ??-?? #.#|order ########|*.com|*.*.org|(*)|[*]|[#]|*-*|*_* = ##|*(*)|*[#].*"
).split("|")
COMMON_WORDS = (
    "the of and a to in is by at on for with from me my name number please written dear call "
    "der die und ist mein in von le la de et je un el en y que"
).split()


class AnnotatedText(NamedTuple):
    text: str
    spans: list[Span]


def generate_synthetic_examples(count: int, seed: int = 0) -> list[AnnotatedText]:
    generator = _ExampleGenerator(seed)
    return [generator.passage() for _ in range(count)]


class _ExampleGenerator(random.Random):
    """Generates annotated passages from mentions, each a ``(cue, text, PII type or None)``."""

    def passage(self) -> AnnotatedText:
        mentions = [*self.entity(), *self.decoy_name(), *self.decoy_name()]
        for template in self.sample(HARD_NEGATIVE_FORMATS, 2):
            mentions += [("", self.fill(template), None)] * self.choice([1, 1, 2, 4])
        self.shuffle(mentions)
        text, spans = "", []
        for cue, mention, pii_type in mentions:
            if text or self.random() < 0.7:
                filler = " ".join(self.prose_word() for _ in range(self.randint(1, 4)))
                starts_sentence = not text or text.endswith((". ", "\n"))
                text += (
                    filler.capitalize() if starts_sentence else filler
                ) + self.gap()
            text += cue + mention
            if pii_type:
                spans.append(Span(pii_type, len(text) - len(mention), len(text)))
            text += self.gap()
        return AnnotatedText(text, spans)

    def entity(self) -> list[tuple]:
        pii_type = self.choice(
            ["name", "name", "name", "telephone", "identifier", "mailbox"]
        )
        if pii_type == "name":
            return self.person()
        template = self.choice(
            UNAMBIGUOUS_FORMATS[pii_type] + CONTEXT_DEPENDENT_FORMATS.get(pii_type, [])
        )
        use_cue = pii_type in CONTEXT_CUES and (
            template not in UNAMBIGUOUS_FORMATS[pii_type] or self.random() < 0.5
        )
        value = self.fill(template)
        primary_mention = (
            self.choice(CONTEXT_CUES[pii_type]) if use_cue else "",
            value,
            pii_type,
        )
        return [primary_mention] + [("", value, pii_type)] * self.randint(0, 1)

    def person(self) -> list[tuple]:
        parts = [self.word().title() for _ in range(self.randint(1, 2))]
        if self.random() < 0.2:
            local_part = ".".join(parts).lower() + self.fill(self.choice(["", "##"]))
            primary_mention = ("", f"{local_part}@{self.word()}.example", None)
        else:
            primary_mention = (
                self.choice(CONTEXT_CUES["name"]),
                " ".join(parts),
                "name",
            )
        return [primary_mention] + [
            ("", mention, "name") for mention in self.variants(parts, 0, 4)
        ]

    def decoy_name(self) -> list[tuple]:
        apply_case = self.choice([str.title, str.title, str.title, str.upper])
        parts = [apply_case(self.word()) for _ in range(self.choice([1, 1, 2, 3]))]
        return [
            ("", mention, None)
            for mention in self.variants(parts, 1, self.choice([1, 3, 9]))
        ]

    def variants(self, parts: list[str], min_count: int, max_count: int) -> list[str]:
        candidates = [
            *parts,
            *parts,
            *parts,
            " ".join(parts),
            " ".join(parts),
            parts[-1].upper(),
        ]
        return self.choices(candidates, k=self.randint(min_count, max_count))

    def fill(self, template: str) -> str:
        generators = {
            "#": lambda: self.choice(string.digits),
            "?": lambda: self.choice(string.ascii_uppercase),
            "*": self.word,
        }
        return "".join(
            generators[char]() if char in generators else char for char in template
        )

    def word(self) -> str:
        syllables = range(self.randint(2, 4))
        return "".join(
            self.choice("bcdfghklmnprstvz") + self.choice("aeiou") for _ in syllables
        )

    def prose_word(self) -> str:
        return self.choice(COMMON_WORDS) if self.random() < 0.5 else self.word()

    def gap(self) -> str:
        if self.random() < 0.1:
            return (
                "".join(self.choices("!?;*#$%&|~=/<>\"' ", k=self.randint(1, 3))) + " "
            )
        return self.choices(
            [" ", ", ", ". ", ".\n", "\n", ": "], [12, 2, 4, 1, 0.5, 0.5]
        )[0]
