"""Simple, unoptimized Python reference implementations used to verify the library's results."""

import gzip
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable

import regex


def split_fields(line: str) -> list[str]:
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def parse_int(text: str) -> int | None:
    if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def is_valid_raw(line: str) -> bool:
    fields = split_fields(line)
    return len(fields) in (5, 6) and parse_int(fields[0]) is not None


def file_lines(filename: str, content: bytes) -> list[str]:
    raw = gzip.decompress(content) if filename.endswith(".gz") else content
    return [line.decode() for line in raw.removeprefix("\ufeff".encode()).splitlines()]


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def connected_components(
    edges: Iterable[tuple[str, str]],
) -> list[tuple[str, str, int]]:
    components: list[set[str]] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


def page_rank(
    edges: list[tuple[str, str]], iterations: int, damping: float = 0.85
) -> dict[str, float]:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return ranks


def normalize_name(name: str) -> str:
    casefolded = unicodedata.normalize("NFKC", name).casefold()
    return regex.sub(r"""[\p{White_Space}"'‘’“”]""", "", casefolded)


def repair_names(finals: list, aliases: dict[str, str], members: list) -> list[tuple]:
    leagues_by_name = defaultdict(set)
    for final in finals:
        for name in {final.champion, final.runner_up} - {None}:
            leagues_by_name[name].add(final.league_id)
    normalized_entries = {
        entry: normalize_name(entry)
        for entry in {*aliases, *(row.team for row in members)}
    }
    title_counts = Counter(final.champion for final in finals)
    memberships = {row[:2] for row in members}

    def find_candidates(name: str) -> list[str]:
        if name in normalized_entries:
            return [aliases[name]] if aliases.get(name, name) != name else []
        normalized_name = normalize_name(name)
        return [
            entry
            for entry, normalized in normalized_entries.items()
            if normalized == normalized_name
        ] or [
            entry
            for entry in normalized_entries
            if (
                entry not in leagues_by_name
                or leagues_by_name[entry] & leagues_by_name.get(name, set())
            )
            and one_edit_apart(name, entry)
        ]

    def resolve_name(name: str) -> tuple[str, str]:
        path = [name]
        while len(candidates := find_candidates(path[-1])) == 1:
            if candidates[0] in path:
                return name, "cyclic"
            path += candidates
        if candidates:
            return path[-1], "ambiguous"
        return path[-1], (
            "unchanged" if path[-1] == aliases.get(name, name) else "mended"
        )

    def get_conference(team: str) -> str | None:
        return next((tag for tag in "EW" if (team, tag) in memberships), None)

    resolutions = {name: resolve_name(name) for name in leagues_by_name}
    return [
        (name, *resolution, get_conference(resolution[0]), title_counts[name])
        for name, resolution in resolutions.items()
    ]
