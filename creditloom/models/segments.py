"""Segmentation using business rules extracted from a shallow decision tree."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.models.boosting import feature_vector
from creditloom.operators.relational import all_of

MAX_SPLIT_CANDIDATES = 128
_BRANCH_PATTERN = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass(frozen=True)
class Rule:
    """The conditions on a root-to-leaf path, each a (feature, '<=' or '>', threshold) tuple."""

    conditions: Sequence[tuple[str, str, float]] = ()

    def __str__(self) -> str:
        clauses = [
            f"{feature} {op} {threshold!r}"
            for feature, op, threshold in self.conditions
        ]
        return " AND ".join(clauses) or "true"

    def applies(self) -> Column:
        return all_of(
            F.col(feature) > threshold if op == ">" else F.col(feature) <= threshold
            for feature, op, threshold in self.conditions
        )


def fit_rules(
    df: DataFrame, features: Sequence[str], label: str, max_depth: int, seed: int
) -> list[Rule]:
    """Fit a tree and return one rule per leaf. Each row with finite features matches exactly one."""
    if df.isEmpty():
        return [Rule()]
    # On a 0/1 label a regressor finds the same splits as a classifier, but MLlib does not merge
    # regression leaves that share a majority class and differ in risk.
    regressor = DecisionTreeRegressor(
        labelCol=label, maxDepth=max_depth, maxBins=MAX_SPLIT_CANDIDATES, seed=seed
    )
    tree = regressor.fit(df.select(label, feature_vector(features).alias("features")))

    # MLlib exposes the tree structure to Python only as an indented debug string.
    rules, path = [], {}
    for line in tree.toDebugString.splitlines():
        if branch := _BRANCH_PATTERN.match(line):
            indent, feature_index, op, threshold = branch.groups()
            path = {
                level: condition
                for level, condition in path.items()
                if level < len(indent)
            }
            path[len(indent)] = (features[int(feature_index)], op, float(threshold))
        elif "Predict:" in line:
            rules.append(Rule(tuple(path.values())))
    return rules


def assign_leaf(rules: Sequence[Rule]) -> Column:
    """Return the 1-based index of the rule that each row matches."""
    return F.coalesce(
        *[F.when(rule.applies(), leaf_id) for leaf_id, rule in enumerate(rules, 1)]
    )
