"""Decision trees as SQL expressions, which a session parses at once however many limits they hold."""

from __future__ import annotations

import re
from typing import NamedTuple

_LINE = re.compile(r"^( *)(?:(If|Else) \(feature (\d+) (<=|>) (\S+)\)|Predict: (\S+)|Tree \d+ \(weight (\S+)\):)")


class Split(NamedTuple):
    feature: int
    above: bool
    border: float

    def holds(self, features: list[str]) -> str:
        return f"{features[self.feature]} {'>' if self.above else '<='} {self.border!r}D"


class Path(NamedTuple):
    """The splits from a tree's root to a leaf, and what the leaf adds."""

    splits: tuple[Split, ...]
    value: float


def paths(description: str) -> list[list[Path]]:
    """The leaves of every tree of an ensemble over continuous features, from its toDebugString."""
    trees: list[list[Path]] = []
    weight, above = 1.0, []
    for found in filter(None, map(_LINE.match, description.splitlines())):
        indent, branch, feature, side, border, value, tree_weight = found.groups()
        if tree_weight:
            trees.append([])
            weight, above = float(tree_weight), []
            continue
        above = [(depth, split) for depth, split in above if depth < len(indent)]
        if branch:
            above.append((len(indent), Split(int(feature), side == ">", float(border))))
        else:
            trees[-1].append(Path(tuple(split for _, split in above), weight * float(value)))
    return trees


def conjunction(splits: tuple[Split, ...], features: list[str]) -> str:
    """Whether all splits hold. features: the SQL of each feature."""
    return " AND ".join(split.holds(features) for split in splits) or "true"


def summed(trees: list[list[Path]], features: list[str]) -> str:
    """The ensemble's raw prediction."""
    cases = [" ".join(f"WHEN {conjunction(path.splits, features)} THEN {path.value!r}D" for path in tree) for tree in trees]
    return " + ".join(["0D", *[f"CASE {case} END" for case in cases]])
