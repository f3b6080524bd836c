"""An interpretable quality classifier: a sparse ensemble of weighted rules over text statistics.

Every path from the root of a shallow tree is a candidate rule, and lasso regression selects and weights
the rules (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). They are then compiled
into a single Spark expression.
"""

import math
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.corpus import sample_labelled_documents, unique_column_name
from tillstar.llm.text_statistics import STATISTICS, text_statistics
from tillstar.sources.scratch import materialize, scratch_scope

_TREE_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_LASSO_STEPS = 4000


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        terms = [
            F.when(_matches_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    trees: int = 16,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on the ``text`` of up to ``max_documents`` documents whose ``quality`` in ``labels`` is 0 or 1.

    A higher lasso ``penalty`` selects fewer rules. If there are no labels, only one class, or no usable
    tree splits, the model has no rules and predicts the smoothed positive rate for every text.
    """
    statistics = F.col("statistics")
    sample = sample_labelled_documents(documents, labels, "quality", max_documents)
    with scratch_scope(documents.sparkSession):
        examples = materialize(
            sample.select("label", text_statistics("text").alias("statistics"))
        )
        n_positive, n_negative = examples.agg(
            *(F.count_if(F.col("label") == label) for label in (1, 0))
        ).first()
        baseline_model = RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
        if not n_positive or not n_negative:
            return baseline_model
        # The forest samples by row position, so sort the bounded sample to make training independent of partitioning.
        examples = materialize(
            examples.coalesce(1).sortWithinPartitions(statistics, "label")
        )
        features = array_to_vector(F.array(*(statistics[name] for name in STATISTICS)))
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=128, seed=seed
        )
        forest_model = forest.fit(examples.select("label", features.alias("features")))
        rules = sorted(
            set(extract_tree_rules(forest_model.toDebugString)),
            key=lambda rule: (len(rule), rule),
        )
        if not rules:
            return baseline_model
        # Aggregate examples with the same rule matches and label into one weighted row for the lasso.
        rule_matches = F.array(*(_matches_rule(rule, statistics) for rule in rules))
        weighted_rows = sorted(
            examples.groupBy(rule_matches, "label").count().collect()
        )
    intercept, weights = fit_lasso_logistic(
        *map(np.array, zip(*weighted_rows)), penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, name: str = "score"
) -> DataFrame:
    """Add a column ``name`` with the probability (0 to 1) that the text is of good quality.

    Each text is scored in full and independently, and no other columns are read, so duplicate rows get
    the same score and null ids have no effect. A null text is scored as an empty string, whose statistics
    are all 0. Empty input gives empty output, and an existing column of the same name is overwritten.
    """
    statistics_col = unique_column_name(documents, "statistics")
    with_statistics = documents.withColumn(statistics_col, text_statistics("text"))
    return with_statistics.withColumn(
        name, model.probability(F.col(statistics_col))
    ).drop(statistics_col)


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score``, unchanged."""
    score_col = unique_column_name(documents, "score")
    return (
        score_quality(documents, model, score_col)
        .where(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Parse an MLlib tree debug string and yield the path to each node as a rule.

    A deeper split replaces an earlier one on the same feature and direction, since it is the tighter bound.
    """
    path: list[tuple[int, Condition]] = []
    for indent, feature, comparison, threshold in _TREE_BRANCH_PATTERN.findall(
        debug_string
    ):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(
                    STATISTICS[int(feature)], comparison == ">", float(threshold)
                ),
            )
        )
        yield tuple(
            sorted(
                {
                    (condition.statistic, condition.is_above): condition
                    for _, condition in path
                }.values()
            )
        )


def fit_lasso_logistic(
    rule_matches: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log-loss plus ``penalty`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009). Among identical or
    complementary columns, only the first gets a weight.
    """
    _, distinct_cols = np.unique(
        rule_matches ^ rule_matches[0], axis=1, return_index=True
    )
    sample_weights = counts / counts.sum()
    means = sample_weights @ rule_matches[:, distinct_cols]
    design_matrix = np.column_stack(
        [np.ones(len(rule_matches)), rule_matches[:, distinct_cols] - means]
    )
    step_size = (
        4 / np.linalg.norm(design_matrix * np.sqrt(sample_weights)[:, None], 2) ** 2
    )
    shrinkage = np.append(0, np.full(len(distinct_cols), step_size * penalty))
    coefs = lookahead = np.zeros(design_matrix.shape[1])
    for step in range(_LASSO_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ lookahead / 2)) / 2
        updated = (
            lookahead
            - step_size * (sample_weights * (probabilities - labels)) @ design_matrix
        )
        prev_coefs = coefs
        coefs = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = coefs + step / (step + 3) * (coefs - prev_coefs)
    weights = np.zeros(rule_matches.shape[1])
    weights[distinct_cols] = coefs[1:]
    return float(coefs[0] - means @ coefs[1:]), weights


def _matches_rule(rule: Rule, statistics: Column) -> Column:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
