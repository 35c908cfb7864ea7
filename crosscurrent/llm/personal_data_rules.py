"""PII detection rules: Java regex patterns, gazetteers and checksums for each kind.

Patterns use possessive quantifiers and match only from the start of a character run, so they
take linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen
    Catherine Charles Christian Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco
    François George Hans Helen Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John
    Jorge Joseph José Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel
    Margaret Maria Marie María Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas
    Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
"""
# Words that mark a capitalised phrase as a place, organisation or title rather than a person.
_IMPERSONAL_WORDS = """
    Airport Avenue Bank Bridge Center Church City College Company Corporation County Foundation
    Group Hall Hospital Hotel Inc Institute Island Lake Library License Ltd Museum Park Press Public
    River Road School Square Station Street University Version
"""
_MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo"
)
_SHARED_MAILBOXES = (
    "admin contact help info no-reply noreply office press sales support webmaster"
)
_STREET_WORDS = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"


def _regex_alternation(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _preceding_keyword_pattern(keywords: str, reach: int = 16) -> str:
    """Build a regex for a keyword within ``reach`` characters of the end, on the same line."""
    return (
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(keywords)}(?!\p{{L}}).{{0,{reach}}}\z"
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiRule:
    """Detection rule for one kind of PII.

    ``pattern`` finds candidates and ``check`` validates them. ``listed`` and ``impersonal`` are
    positive and negative gazetteers matched against a candidate's value, and ``cue`` is matched
    against the preceding text. If ``certain`` is set, well-formed candidates are always reported;
    otherwise the classifier decides.
    """

    pattern: str
    cue: str
    check: Callable[[Column], Column] | None = None
    listed: str | None = None
    impersonal: str | None = None
    certain: bool = False


PII_RULES = {
    "email": PiiRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue=_preceding_keyword_pattern(
            "contact correo courriel e-?mail from mail mailto write"
        ),
        check=lambda value: lit(True),
        listed=rf"(?i)@{_regex_alternation(_MAIL_PROVIDERS)}\.",
        impersonal=rf"(?i)^{_regex_alternation(_SHARED_MAILBOXES)}@",
        certain=True,
    ),
    "ip": PiiRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cue=_preceding_keyword_pattern("address client host ip login"),
        check=_regex_validator(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
        ),
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        certain=True,
    ),
    "card": PiiRule(
        r"[0-9](?:[ -]?[0-9]){12,}+",
        cue=_preceding_keyword_pattern(
            "amex card carte karte kreditkarte mastercard tarjeta visa"
        ),
        check=_passes_luhn,
        listed=r"^(?:3[47]|4|5[1-5]|6011)",
        certain=True,
    ),
    "phone": PiiRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        cue=_preceding_keyword_pattern(
            "call fax mobile phone tel telefon teléfono téléphone"
        ),
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        listed=r"^\+(?:1|33|34|44|49|52)",
        certain=True,
    ),
    "local_phone": PiiRule(
        r"(?=[(0-9])(?<![0-9+(]|[0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ -]?[0-9])",
        cue=_preceding_keyword_pattern(
            "call fax mobile phone tel telefon teléfono téléphone"
        ),
        check=_regex_validator(r"^\(?[2-9]"),
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    # A long digit string that fails the Luhn check: an account number or a mistyped card number.
    "account": PiiRule(
        r"(?=[0-9])(?<![0-9]|[0-9][ .,-])[0-9]{14,19}+(?![ .,-]?[0-9])",
        cue=_preceding_keyword_pattern("account card compte cuenta iban konto"),
        check=lambda value: ~_passes_luhn(value),
    ),
    "ssn": PiiRule(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        cue=_preceding_keyword_pattern("security ssn taxpayer"),
        check=_regex_validator(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    "birth_date": PiiRule(
        r"(?=[0-9])(?<![0-9.])"
        r"(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
        cue=_preceding_keyword_pattern(
            "birth birthday born dob geboren nacida nacido naissance né née"
        ),
    ),
    "address": PiiRule(
        r"(?<![0-9.-])[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
        cue=_preceding_keyword_pattern("address adresse dirección lives resides ship"),
        listed=rf" {_regex_alternation(_STREET_WORDS)}$",
    ),
    "name": PiiRule(
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Call|Contact|Dear|Dr|Frau|Hello|Herr|Hi|Mr|Mrs|Ms))"
        r"(?: \p{Lu}\p{Ll}++){1,2}+",
        cue=_preceding_keyword_pattern(
            "dear dr frau herr madame monsieur mr mrs ms name.is señor señora", reach=2
        ),
        listed=rf"(?:^| ){_regex_alternation(_GIVEN_NAMES)} ",
        impersonal=rf"\b{_regex_alternation(_IMPERSONAL_WORDS)}\b",
    ),
}

# Keywords indicating that the following number or title does not refer to a person.
NEGATIVE_CONTEXT_PATTERN = _preceding_keyword_pattern(
    "build code doi invoice isbn model order part release serial sku version", reach=8
)
# Placeholder values made of a single repeated digit, such as 000-00-0000.
PLACEHOLDER_PATTERN = r"^[^0-9]*+([0-9])(?:[^0-9]*+\1){6,}+$"
