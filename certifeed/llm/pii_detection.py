"""Detect PII in text: contact details, account numbers, credentials and names.

A mention is a text span that refers to an entity, identified by `kind` and `value`. Values are
normalized, so `+33 6 12 34 56 78` and `06.12.34.56.78` refer to the same entity.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from certifeed.llm import personal_names as names
from certifeed.llm import streets


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_card_number(written: str) -> str | None:
    return (
        None
        if luhn_remainder(_strip_non_alphanumeric(written))
        else _strip_non_alphanumeric(written)
    )


def _parse_iban(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if iban_remainder(_strip_non_alphanumeric(written)) == 1
        else None
    )


def _normalize_phone(written: str) -> str | None:
    """Keep the last nine digits, which are the same with and without a country code or a trunk prefix."""
    return (
        _strip_non_alphanumeric(written)[-9:]
        if 10 <= len(_strip_non_alphanumeric(written)) <= 15
        else None
    )


class _DetectionRule(NamedTuple):
    """A PII regex rule. `hint` is a much cheaper prefilter for `pattern`; `read` parses a match into a value or None."""

    kind: str
    hint: str
    pattern: str
    read: Callable[[str], str | None] = str


_BEGINS = r"(?<![0-9A-Za-z_]|[0-9][.-])"
_ENDS = r"(?![0-9A-Za-z_]|[.-][0-9])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SECRET_LABEL = r"(?i:token|secret|password|passwd|api[_-]?key)[\"']? ?[:=] ?[\"']?"
_SECRET_CHAR = r"[0-9A-Za-z_+/!#$%*?@^~-]"
# API key prefixes of widely used services. A prefix only identifies the issuer, so it is left in the text.
_KEY_PREFIX = (
    r"A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_"
)
_HEXTET = r"[0-9A-Fa-f]{1,4}"

_CAPITALISED_WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]{1,40}\b"
_HOUSE_NUMBER = r"[1-9][0-9]{0,4}[A-Za-z]?"
_STREET_NAME = rf"(?:(?:{'|'.join(streets.PARTICLES)}) ){{0,2}}{_CAPITALISED_WORD}(?:[ -]{_CAPITALISED_WORD}){{0,2}}"
_ENGLISH, _FRENCH, _SPANISH, _GERMAN = map(
    "|".join, (streets.ENGLISH, streets.FRENCH, streets.SPANISH, streets.GERMAN)
)

# When two mentions overlap, the earlier rule takes precedence.
_DETECTION_RULES = (
    _DetectionRule(
        "secret",
        "PRIVATE KEY-",
        r"PRIVATE KEY-----\s+\K[0-9A-Za-z][0-9A-Za-z+/=\s]*+(?=-----END)",
    ),
    _DetectionRule(
        "secret",
        "@",
        r"://[^\s:/?#@]{0,64}:\K(?=[^\s/?#@]{0,64}[0-9A-Za-z])[^\s/?#@]+(?=@)",
    ),
    _DetectionRule(
        "email",
        "@",
        r"[\p{Latin}0-9_][\p{Latin}0-9_.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        str.lower,
    ),
    _DetectionRule(
        "secret",
        _KEY_PREFIX,
        _BEGINS + rf"(?:{_KEY_PREFIX})\K[0-9A-Za-z_-]{{15,}}[0-9A-Za-z]",
    ),
    _DetectionRule(
        "secret",
        "eyJ",
        _BEGINS + r"eyJ[0-9A-Za-z_-]{8,1000}\.eyJ\K[0-9A-Za-z_-]++\.[0-9A-Za-z_-]+",
    ),
    _DetectionRule(
        "secret",
        "Bearer ",
        r"\bBearer \K(?=[A-Za-z_.+/-]{0,64}[0-9])[0-9A-Za-z_.+/-]{15,}[0-9A-Za-z]",
    ),
    _DetectionRule(
        "secret",
        _SECRET_LABEL,
        _SECRET_LABEL
        + rf"\K(?={_SECRET_CHAR}{{0,64}}[0-9]){_SECRET_CHAR}{{7,}}[0-9A-Za-z]",
    ),
    _DetectionRule(
        "secret", _SECRET_LABEL, _SECRET_LABEL + rf"\K{_SECRET_CHAR}{{15,}}[A-Za-z]"
    ),
    _DetectionRule(
        "iban",
        r"[A-Z]{2}\d\d",
        _BEGINS + r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?" + _ENDS,
        _parse_iban,
    ),
    _DetectionRule(
        "card",
        r"\d{4}[ -]?\d{4}",
        _BEGINS
        + r"(?:(?=4|5[1-5]|2[2-7]|35|6[025])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})" + _ENDS,
        _parse_card_number,
    ),
    _DetectionRule(
        "ssn",
        r"\d-\d\d-\d",
        _BEGINS + r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}" + _ENDS,
        _strip_non_alphanumeric,
    ),
    _DetectionRule(
        "ipv4", r"\d\.\d+\.\d", _BEGINS + rf"{_OCTET}(?:\.{_OCTET}){{3}}" + _ENDS
    ),
    _DetectionRule(
        "ipv6",
        r"(?::[0-9A-Fa-f]+){7}",
        _BEGINS + rf"{_HEXTET}(?::{_HEXTET}){{7}}" + _ENDS,
        str.lower,
    ),
    _DetectionRule(
        "ipv6",
        "::",
        _BEGINS
        + rf"(?![A-Fa-f]{{4}})[0-9A-Fa-f]{{4}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
        + _ENDS,
        str.lower,
    ),
    _DetectionRule(
        "mac",
        r"(?::[0-9A-Fa-f]+){5}",
        _BEGINS + r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}" + _ENDS,
        str.lower,
    ),
    _DetectionRule(
        "phone",
        r"\+\d|\d\d[ .-]\d\d",
        _BEGINS
        + r"(?:\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}|\+[2-9](?:[ .()-]{0,2}[0-9]){9,13}"
        r"|(?:1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}"
        r"|(?<![0-9] )(?:1 )?(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2}) [0-9]{3}[ -][0-9]{4}(?! [0-9]))"
        + _ENDS,
        _normalize_phone,
    ),
    _DetectionRule(
        "street",
        rf" (?:{_ENGLISH})\b|\d\w?,? (?i:{_FRENCH}) |(?:{_SPANISH}) |(?:{_GERMAN}) \d",
        _BEGINS
        + rf"(?:{_HOUSE_NUMBER} (?:{_CAPITALISED_WORD} ){{1,3}}(?:{_ENGLISH})|{_HOUSE_NUMBER},? (?i:{_FRENCH}) {_STREET_NAME}"
        rf"|(?:{_SPANISH}) {_STREET_NAME},? {_HOUSE_NUMBER}|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN}) {_HOUSE_NUMBER})"
        + _ENDS,
        str.lower,
    ),
)

_GENDER_BY_NAME = {
    name.lower(): gender
    for gender, given_names in names.GIVEN_NAMES.items()
    for name in given_names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in names.TITLES.items() for title in titles
}
_KNOWN_GIVEN_NAME = "|".join(
    f"{name}|{name.upper()}"
    for given_names in names.GIVEN_NAMES.values()
    for name in given_names
)
_TITLE, _ARABIC, _CHINESE, _JAPANESE = map(
    "|".join,
    (
        _GENDER_BY_TITLE,
        names.ARABIC_TITLES,
        names.CHINESE_TITLES,
        names.JAPANESE_TITLES,
    ),
)
_NAME_CUE = f"(?i:{'|'.join(names.NAME_CUES)})"
_NAME_HINT = rf"(?:{_KNOWN_GIVEN_NAME}|(?:{_TITLE})\.?|{_NAME_CUE}|{_ARABIC}) |{_CHINESE}|{_JAPANESE}|[<(][\w.]+@"
_NAME_INTRODUCTION = (
    rf"\b(?:(?P<title>{_TITLE})\.? (?:(?:{_TITLE})\.? )*+(?:(?P<given>{_CAPITALISED_WORD}) )?"
    rf"|(?:(?P<given>{_KNOWN_GIVEN_NAME})[ -]){{1,3}})(?:\p{{Lu}}\. )?(?P<family>{_CAPITALISED_WORD})(?:-(?P<family>{_CAPITALISED_WORD}))?"
)
_NAME_AFTER_CUE = rf"\b{_NAME_CUE} (?!(?:{_TITLE})\b)(?P<given>{_CAPITALISED_WORD})(?: (?P<family>{_CAPITALISED_WORD}))?"
_NAME_BEFORE_EMAIL = (
    rf"\b(?!(?:{_TITLE})\b)(?P<given>(?=(?P<initial>\p{{Lu}})){_CAPITALISED_WORD}) (?P<family>{_CAPITALISED_WORD})"
    r" [<(](?i:(?:\g<given>|\g<initial>)[._]?\g<family>)[0-9]*@"
)
_CASELESS_SCRIPT_NAME = rf"(?<=\b(?:{_ARABIC}) )[^\P{{Arabic}}\P{{L}}]+|\p{{Han}}(?={_CHINESE})|\p{{Han}}{{2}}(?={_JAPANESE})"


def _strip_gender_suffix(family_name: str) -> str:
    """Return a family name without its gendered suffix, which is not sensitive and is left in the text."""
    return regex.sub(rf"(?i)(?<=...)(?:{names.FAMILY_ENDINGS})$", "", family_name)


def find_full_name_candidates(texts: pa.Array) -> Iterator[tuple[int, str, str]]:
    """Yield the row index and normalized given and family name for each distinct pair of adjacent capitalised words."""
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, r"\p{Lu}[\pL\pM]+ \p{Lu}")
    )
    for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
        for given, family in set(
            regex.findall(rf"\b({_CAPITALISED_WORD}) (?=({_CAPITALISED_WORD}))", text)
        ):
            yield row, given.lower(), _strip_gender_suffix(family).lower()


def _find_name_mentions(text: str, known_names: list[dict]) -> Iterator[Mention]:
    """Detect names from context, then yield every occurrence of any part of those names or of `known_names`.

    A name is detected by a title, a listed given name, a cue such as "my name is", or a matching email address.
    """
    gender_by_given_name = {
        name["given"]: _GENDER_BY_NAME.get(name["given"]) for name in known_names
    }
    family_stems = {name["family"] for name in known_names}
    for pattern in (_NAME_INTRODUCTION, _NAME_AFTER_CUE, _NAME_BEFORE_EMAIL):
        for match in regex.finditer(pattern, text):
            family_stems.update(
                _strip_gender_suffix(name).lower() for name in match.captures("family")
            )
            title_gender = _GENDER_BY_TITLE.get(match.groupdict().get("title"))
            for name in map(str.lower, match.captures("given")):
                gender_by_given_name[name] = (
                    _GENDER_BY_NAME.get(name)
                    or gender_by_given_name.get(name)
                    or title_gender
                )
    for match in (
        regex.finditer(rf"\b{_CAPITALISED_WORD}", text)
        if family_stems or gender_by_given_name
        else ()
    ):
        if (name := match[0].lower()) in gender_by_given_name:
            yield Mention(*match.span(), "given_name", name, gender_by_given_name[name])
        elif (stem := _strip_gender_suffix(match[0])).lower() in family_stems:
            yield Mention(
                match.start(), match.start() + len(stem), "family_name", stem.lower()
            )
    for match in regex.finditer(_CASELESS_SCRIPT_NAME, text):
        yield Mention(*match.span(), "family_name", match[0])


def _find_text_mentions(
    text: str, rules: list[_DetectionRule], has_name_hint: bool, known_names: list[dict]
) -> Iterator[Mention]:
    for rule in rules:
        for match in regex.finditer(rule.pattern, text):
            if value := rule.read(match[0]):
                yield Mention(*match.span(), rule.kind, value)
    if has_name_hint or known_names:
        yield from _find_name_mentions(text, known_names)


def find_mentions(
    texts: pa.Array, known_names: pa.Array | None = None
) -> Iterator[tuple[int, Mention]]:
    """Yield (row index, mention) pairs for non-null texts. Spans are in code points and don't overlap.

    `known_names` lists, for each text, the `given` and `family` names to match without requiring context.
    """
    hints = [*(rule.hint for rule in _DETECTION_RULES), _NAME_HINT]
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "" if known_names else "|".join(hints))
    )
    candidate_texts = texts.take(rows)
    hint_matches = [
        pc.match_substring_regex(candidate_texts, hint).to_pylist() for hint in hints
    ]
    for row, text, *rule_mask, has_name_hint in zip(
        rows.to_pylist(), candidate_texts.to_pylist(), *hint_matches
    ):
        span_mask = bytearray(len(text))
        row_names = known_names[row].as_py() if known_names else []
        for mention in _find_text_mentions(
            text,
            [rule for rule, has_hint in zip(_DETECTION_RULES, rule_mask) if has_hint],
            has_name_hint,
            row_names,
        ):
            if not any(span_mask[mention.start : mention.end]):
                span_mask[mention.start : mention.end] = b"\1" * (
                    mention.end - mention.start
                )
                yield row, mention
