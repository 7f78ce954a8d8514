"""A lexer for assignments in source and configuration files that scores assigned literals as likely secrets."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

# How strongly each keyword in a name indicates that the assigned value is a secret.
SENSITIVE_NAME_SCORES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "private_key": 1.0,
    "api_key": 0.95,
    "access_key": 0.95,
    "signing_key": 0.95,
    "encryption_key": 0.95,
    "token": 0.9,
    "credential": 0.9,
    "pwd": 0.8,
    "authorization": 0.8,
    "auth": 0.7,
    "pass": 0.7,
}

# Suffixes of names that hold metadata about a secret rather than the secret itself, e.g. `password_file`.
DESCRIPTIVE_SUFFIXES = {
    "file",
    "path",
    "dir",
    "url",
    "uri",
    "endpoint",
    "name",
    "label",
    "field",
    "header",
    "type",
    "length",
    "count",
    "size",
    "ttl",
    "expiry",
    "prompt",
    "message",
    "hint",
    "pattern",
    "policy",
}

# Prefilter: any text containing a sensitive name matches this pattern case-insensitively.
SENSITIVE_HINT_PATTERN = "|".join(name.split("_")[-1] for name in SENSITIVE_NAME_SCORES)

_TARGET_RE = re.compile(
    r"""
      \b(?:key|name)=["'](?P<attribute>[\w.:-]+)["'][ \t]+value=
    | \b(?:define|setenv|putenv|setProperty|put)\([ \t]*["'](?P<argument>[\w.-]+)["'][ \t]*,
    | \bset(?P<setter>[A-Z_]\w*)\(
    | (?:\#define|^ENV|^setenv)[ \t]+(?P<directive>\w+)[ \t]
    | <(?P<element>[A-Za-z_][\w.-]*)>
    | \b(?:var|const)[ \t]+(?P<declared>\w+)[ \t]+[\w.*\[\]]+[ \t]*=(?!=)
    | (?<![\w.-])[.-]*(?P<name>[A-Za-z_][\w.-]*)
      (?: ["'][ \t]*:\s+(?=["'])
        | (?:["']?\]?|\[\w{0,40}\])[ \t]*
          (?: :[ \t]*[&*A-Za-z_][\w.&*'?|,\[\]<>\ ]{0,80}?(?:\ =(?!=)|=(?=[ \t]*["']))
            | :=|=>|<-|\+=|=(?!=)|:(?![:/])
          )
      )
    """,
    re.VERBOSE | re.MULTILINE | re.ASCII,
)
_TERM_RE = re.compile(
    r"""
    [ \t]*(?:\(\s*)?
    (?: [bfru]?(?P<quotes>"{3}|'{3})(?P<lines>(?s:.*?))(?P=quotes)
      | [bfru]?(?P<quote>["'`])(?P<string>(?:(?!(?P=quote))[^\\\n]|\\.)*)(?P=quote)
      | (?P<variable>\$\{[\w.]+\}|\$[A-Za-z_]\w*)
      | (?:Bearer|Basic)[ \t]+(?P<credentials>[\w.~+/${}-]+=*)
      | (?P<bare>[^\s"'`,;:=&<>()\[\]{}]+=*)(?P<call>[(\[])?
    )
    """,
    re.VERBOSE | re.ASCII,
)
# An unquoted setting (NAME=value or name: value). The value may contain characters that are punctuation in code.
_SETTING_RE = re.compile(
    r"""
    (?<!\S)[\w.-]+(?:=|:[ \t]+)
    (?P<value>[^\s"'`{\[(=>][^\s"'`]*)
    (?:(?P<ends_line>[ \t]*\r?$|[ \t]+\#)|(?=\s))
    """,
    re.VERBOSE | re.MULTILINE | re.ASCII,
)
# Matches the start of a call, generic type, argument or variable name, which rules out an unquoted setting value.
_CODE_RE = re.compile(r"[A-Za-z_.-]+\d?(?:[(\[<]|[,;)\]}]+$)|[a-z]+(?:[._][a-z]+)+$")
_CONCATENATION_RE = re.compile(
    r"""[ \t]*(?:\+|\|\|)\s*|[ \t]*\.[ \t]*(?=["'$])|[ \t]*(?=["'])|(?=\$)"""
)
_BLOCK_HEADER_RE = re.compile(r"[ \t]*[|>][+-]?[ \t]*\r?\n(?P<indent> +)(?=\S)")
_INTERPOLATION_RE = re.compile(
    r"[$#]?\{\{? ?([A-Za-z_][\w.]*) ?\}\}?|(?<!\w)\$([A-Za-z_]\w*)", re.ASCII
)
_IDENTIFIER_RE = re.compile(r"[A-Za-z_.-]+\d?")
_NAME_PARTS_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_RE = re.compile(
    r"(?i)change_?me|example|placeholder|redacted|your[_ -]|xxxx|^<.*>$|^%.*%$"
)

# Entropy, estimated from length and alphabet size, at which a value reaches the maximum entropy score.
_HIGH_ENTROPY_BITS = 36
_WORD_DISCOUNT, _SENTENCE_DISCOUNT = 0.7, 0.4


@dataclass(eq=False)
class _Value:
    """A constant value: its literal spans, the constants it references, and its length and alphabet."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Value"] = field(default_factory=list)
    length: int = 0
    alphabet: set[str] = field(default_factory=set)
    is_folded: bool = False

    def add_literal(self, text: str, start: int, end: int) -> None:
        if end > start and not _PLACEHOLDER_RE.search(text[start:end]):
            self.literals.append((start, end))
            self.length += end - start
            self.alphabet.update(text[start:end])

    def fold(self) -> None:
        """Merge in the lengths and alphabets of all sources in post-order. Cycles are traversed only once."""
        stack = [(self, False)]
        while stack:
            value, sources_are_folded = stack.pop()
            if sources_are_folded:
                value.length += sum(
                    min(source.length, _HIGH_ENTROPY_BITS) for source in value.sources
                )
                value.alphabet.update(*(source.alphabet for source in value.sources))
            elif not value.is_folded:
                value.is_folded = True
                stack += [(value, True), *((source, False) for source in value.sources)]

    def plausibility(self) -> float:
        """Score from 0 to 1 how secret-like the value is. Plain words are discounted, and sentences more so."""
        self.fold()
        entropy_score = min(
            1.0,
            self.length * math.log2(max(len(self.alphabet), 1)) / _HIGH_ENTROPY_BITS,
        )
        if all(
            character.isalpha() or character in " .,:'" for character in self.alphabet
        ):
            return entropy_score * (
                _SENTENCE_DISCOUNT if " " in self.alphabet else _WORD_DISCOUNT
            )
        return entropy_score


class _ConstantTable:
    """Symbol table mapping each name to its latest value. Forward references resolve to the first assignment."""

    def __init__(self) -> None:
        self._assigned: dict[str, _Value] = {}
        self._awaited: dict[str, _Value] = defaultdict(_Value)
        self._doubtful: list[tuple[_Value, int, int]] = []

    def __contains__(self, name: str) -> bool:
        return name in self._assigned

    def __getitem__(self, name: str) -> _Value:
        return self._assigned.get(name) or self._awaited[name]

    def __setitem__(self, name: str, value: _Value) -> None:
        self._assigned[name] = value
        if name in self._awaited:
            self._awaited.pop(name).sources.append(value)

    def named_or_spelled(self, text: str, start: int, end: int) -> _Value:
        """Treat a bare word as a reference. If that name is never assigned, `close` makes it a literal."""
        value = _Value(sources=[self[text[start:end]]])
        self._doubtful.append((value, start, end))
        return value

    def close(self, text: str) -> None:
        """Convert unresolved bare words to literals once all names are known."""
        for value, start, end in self._doubtful:
            if text[start:end] not in self:
                value.add_literal(text, start, end)


def score_name_sensitivity(name: str) -> float:
    """Score a snake, kebab, dotted or camel case name from 0 to 1 by the keywords it contains."""
    parts = [part.lower() for part in _NAME_PARTS_RE.findall(name)]
    if not parts or parts[-1] in DESCRIPTIVE_SUFFIXES:
        return 0.0
    tokens = {*parts, *map("".join, pairwise(parts))}
    tokens |= {token.removesuffix("s") for token in tokens}
    scores = (
        score
        for keyword, score in SENSITIVE_NAME_SCORES.items()
        if keyword.replace("_", "") in tokens
    )
    return max(scores, default=0.0)


def find_sensitive_literals(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Yield the start, end, target name and score of each literal that flows into a sensitive name.

    Targets are the left-hand sides of assignments, keys in JSON, YAML and INI files, XML elements and
    key-value attributes, setters, and `define` and `ENV` directives. Triple-quoted strings and YAML blocks
    may span lines, type annotations are skipped, and an unquoted setting ends at the next whitespace.
    Constants are propagated through references (including forward ones), concatenation and interpolation.
    The score is the name's sensitivity times the folded value's plausibility. A literal that flows into
    several names is reported for the highest-scoring one.
    """
    constants = _ConstantTable()
    sinks = []
    position = 0
    while target := _TARGET_RE.search(text, position):
        name = target[target.lastgroup]
        sensitivity = score_name_sensitivity(name)
        block = _parse_block_scalar(text, target) if sensitivity else None
        value, end = (
            block
            or _parse_setting(text, target, constants)
            or _parse_expression(text, target.end(), constants)
        )
        if target[0].endswith("+=") and name in constants:
            value.sources.append(constants[name])
        constants[name] = value
        # Rescan non-sensitive values, since strings such as connection URLs can contain nested assignments.
        position = target.end(target.lastgroup)
        if sensitivity:
            sinks.append((sensitivity, name, value))
            position = end
    constants.close(text)

    scored_sinks = [
        (sensitivity * value.plausibility(), name, value)
        for sensitivity, name, value in sinks
    ]
    visited = set()
    for score, name, sink in sorted(scored_sinks, key=lambda entry: -entry[0]):
        stack = [sink]
        while stack:
            value = stack.pop()
            if value not in visited:
                visited.add(value)
                stack += value.sources
                yield from ((start, end, name, score) for start, end in value.literals)


def _parse_block_scalar(text: str, target: re.Match) -> tuple[_Value, int] | None:
    """Return the value and end offset of the YAML block scalar indented below `target`, or None."""
    if not (header := _BLOCK_HEADER_RE.match(text, target.end())):
        return None
    column = target.start() - (text.rfind("\n", 0, target.start()) + 1)
    if len(header["indent"]) <= column:
        return None
    lines = re.compile(rf"[^\r\n]*(?:[\r\n]+{header['indent']}[^\r\n]*)*").match(
        text, header.end()
    )
    value = _Value()
    value.add_literal(text, *lines.span())
    return value, lines.end()


def _parse_setting(
    text: str, target: re.Match, constants: _ConstantTable
) -> tuple[_Value, int] | None:
    """Return the value and end offset of the unquoted setting that starts at `target`, or None."""
    setting = _SETTING_RE.match(text, target.start())
    if (
        not setting
        or setting.start("value") < target.end()
        or _CODE_RE.match(word := setting["value"])
    ):
        return None
    start, end = setting.span("value")
    if word in constants or _IDENTIFIER_RE.fullmatch(word):
        return (
            None
            if setting["ends_line"] is None
            else (constants.named_or_spelled(text, start, end), end)
        )
    value = _Value()
    _add_interpolated(value, text, start, end, constants)
    return value, end


def _add_interpolated(
    value: _Value, text: str, start: int, end: int, constants: _ConstantTable
) -> None:
    for reference in _INTERPOLATION_RE.finditer(text, start, end):
        value.add_literal(text, start, reference.start())
        value.sources.append(constants[reference[reference.lastindex]])
        start = reference.end()
    value.add_literal(text, start, end)


def _parse_expression(
    text: str, position: int, constants: _ConstantTable
) -> tuple[_Value, int]:
    """Return the constant part and end offset of the concatenation that starts at `position`."""
    value = _Value()
    while (term := _TERM_RE.match(text, position)) and not term["call"]:
        position = term.end()
        if word := term["bare"]:
            if word not in constants and not _IDENTIFIER_RE.fullmatch(word):
                value.add_literal(text, *term.span("bare"))
                break
            value.sources.append(constants[word])
        else:
            _add_interpolated(value, text, *term.span(term.lastgroup), constants)
        if not (concat_op := _CONCATENATION_RE.match(text, position)):
            break
        position = concat_op.end()
    return value, position
