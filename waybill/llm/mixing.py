"""Resample a corpus to target mixture weights, using soft domain membership.

A classifier trained on a labelled table assigns each document a posterior over the domains. Each
document then gets a sampling rate between 0 and a maximum, fitted by least squares so that the
expected token counts per domain and per source meet their targets. Each word counts as one token,
plus one end-of-text token per document.

The fit uses accelerated projected gradient descent (Beck and Teboulle, 2009) over all documents. A
document's gradient is the product of its memberships and one small vector per step, so those
vectors determine all the rates. Each step scans a membership table and returns only aggregates, and
applying the rates needs no join. A document has exactly one source, so the cost per document does
not grow with the number of sources.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    struct,
)

from waybill.llm.distributed.sampling import (
    SampleLimit,
    balanced_sample,
    deterministic_uniform,
)
from waybill.llm.distributed.texts import apply_text_udf, temp_column_name
from waybill.llm.kernels.arrays import to_list_array
from waybill.llm.kernels.domain_classifier import DomainClassifier, train
from waybill.runtime.scratch import materialize

# These two limits bound the totals collected to the driver and the step vectors sent to each task.
MAX_DOMAINS = 64
MAX_SOURCES = 50_000
# Catch-all label for domains or sources beyond those limits.
OTHER = "(other)"
MAX_STEPS = 40
# Ridge regularization keeps steps small in directions where memberships are nearly collinear.
RIDGE = 0.01
MEMBERS = "tokens long, posteriors array<float>"

Shares = Mapping[str | None, float]
Weights = Shares | Callable[[Shares], Shares]


@dataclass(frozen=True)
class MembershipMatrix:
    """A sparse matrix with one row per document, and domain columns followed by source columns."""

    posteriors: np.ndarray
    source_numbers: np.ndarray
    source_count: int

    def times(self, step: np.ndarray) -> np.ndarray:
        domain_step, source_step = np.split(step, [self.posteriors.shape[1]])
        return self.posteriors @ domain_step + source_step[self.source_numbers]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-document values by domain and by source, weighted by membership."""
        source_totals = np.bincount(self.source_numbers, values, self.source_count)
        return np.concatenate([values @ self.posteriors, source_totals])


@dataclass(frozen=True)
class Mixture:
    """Sampling rates, stored as the gradient descent ``steps`` taken from ``start_rate``.

    ``targets`` and ``expected`` hold token counts for each domain, followed by each source.
    """

    classifier: DomainClassifier
    sources: tuple[str | None, ...]
    start_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()
    targets: np.ndarray | None = None
    expected: np.ndarray | None = None

    def memberships(self, posteriors: pa.Array, sources: pa.Array) -> MembershipMatrix:
        posterior_matrix = (
            posteriors.flatten().to_numpy().reshape(-1, len(self.classifier.domains))
        )
        known_sources = pa.array(self.sources[:-1], sources.type)
        source_idx = (
            pc.index_in(sources, known_sources).fill_null(len(known_sources)).to_numpy()
        )
        return MembershipMatrix(
            posterior_matrix.astype(np.float64), source_idx, len(self.sources)
        )

    def rates(self, memberships: MembershipMatrix) -> np.ndarray:
        rates = previous = np.full(
            len(memberships.posteriors), self.start_rate, np.float64
        )
        for iteration, step in enumerate(self.steps):
            lookahead = _apply_momentum(rates, previous, iteration)
            rates, previous = (
                np.clip(lookahead - memberships.times(step), 0, self.max_rate),
                rates,
            )
        return rates


def temperature_weights(exponent: float) -> Callable[[Shares], Shares]:
    """Return a function raising token shares to ``exponent``: 1 keeps them, and 0 is uniform."""
    return lambda shares: {name: share**exponent for name, share in shares.items()}


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(4000, 16 << 20),
) -> DomainClassifier:
    """Train a classifier on a bounded text sample. ``labels`` maps ``doc_id`` to ``domain``.

    Null domains are ignored. With no labels, every document is in the single domain ``OTHER``.
    """
    valid_labels = materialize(
        labels.selectExpr("doc_id", "string(domain) AS domain").dropna()
    )
    top_domains = (
        valid_labels.groupBy("domain")
        .count()
        .orderBy(desc("count"), "domain")
        .take(MAX_DOMAINS)
    )
    domains = sorted(row.domain for row in top_domains[: MAX_DOMAINS - 1])
    if len(top_domains) in (0, MAX_DOMAINS):
        domains.append(OTHER)
    label_idx = pmod(array_position(lit(domains), col("domain")) - 1, lit(len(domains)))
    encoded_labels = valid_labels.select("doc_id", label_idx.cast("int").alias("label"))
    sample = balanced_sample(docs, encoded_labels, len(domains), sample_limit)
    return train(tuple(domains), sample.texts, sample.labels, sample.prior_shift)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Weights,
    source_weights: Weights | None = None,
    *,
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling rates that yield ``budget`` times the corpus's tokens, allocated by weight.

    Weights are either a mapping, where missing names have weight 0, or a function that builds one
    from the observed token shares. Without ``source_weights``, sources are unconstrained. Gradient
    descent stops when every total is within ``tolerance`` (a fraction of the token budget) of its
    target, or when progress stalls. Targets that are infeasible under ``max_rate`` are approached
    as closely as possible; ``expected`` holds the resulting totals.

    A null ``source`` is a separate source, keyed by None. Null texts are treated as empty and count
    as one token, and long texts are counted in full. For empty input, all targets are 0. Sources
    outside the ``MAX_SOURCES`` largest share a single target under ``OTHER``.
    """
    if budget <= 0 or max_rate <= 0:
        raise ValueError("The budget and the highest rate must be positive")
    membership_col = apply_text_udf(
        lambda texts: _compute_memberships(classifier, texts).to_struct_array(), MEMBERS
    )
    classified = docs.select(
        col("source").cast("string"), membership_col.alias("member")
    )
    membership_df = materialize(classified.select("source", "member.*"))
    source_tokens = membership_df.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    top_sources = (
        source_tokens.orderBy(desc("tokens"), "source").take(MAX_SOURCES)
        if source_weights
        else []
    )
    sources = (*(row.source for row in top_sources), OTHER)
    mixture = Mixture(classifier, sources, min(budget, max_rate), max_rate)

    num_domains = len(classifier.domains)
    num_groups = len(classifier.domains) + len(sources)

    def compute_token_overlap(
        tokens: np.ndarray, memberships: MembershipMatrix
    ) -> np.ndarray:
        return np.array(
            [
                memberships.totals(tokens * share)
                for share in (*memberships.posteriors.T, 1)
            ]
        )

    totals = _sum_over_documents(
        membership_df, mixture, compute_token_overlap, (num_domains + 1, num_groups)
    )
    overlap, token_counts = totals[:-1], totals[-1]
    if not token_counts.any():
        return replace(
            mixture, targets=np.zeros(num_groups), expected=np.zeros(num_groups)
        )
    token_budget = budget * token_counts[num_domains:].sum()
    shares = [
        *_compute_target_shares(
            classifier.domains, token_counts[:num_domains], domain_weights
        ),
        *_compute_target_shares(
            sources,
            token_counts[num_domains:],
            source_weights or temperature_weights(1),
        ),
    ]
    mixture = replace(mixture, targets=token_budget * np.array(shares))
    return _run_gradient_descent(
        membership_df, mixture, overlap, token_counts, tolerance * token_budget
    )


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``tokens``, domain ``posteriors``, the sampling ``rate`` and the number of ``copies``.

    The random draw depends only on ``doc_id``, ``text`` and the seed, so duplicate rows and task
    retries get the same result. Existing columns are kept unless an added column has the same name.
    """

    def compute_rates(texts: pa.Array, sources: pa.Array) -> pa.Array:
        batch = _compute_memberships(mixture.classifier, texts)
        rates = mixture.rates(mixture.memberships(batch["posteriors"], sources))
        return batch.append_column("rate", pa.array(rates)).to_struct_array()

    temp_col = temp_column_name()
    rate_struct = apply_text_udf(
        compute_rates, f"{MEMBERS}, rate double", col("source").cast("string")
    )
    domains = lit(list(mixture.classifier.domains))
    docs_with_rates = docs.withColumn(temp_col, rate_struct).withColumns(
        {
            "tokens": col(temp_col)["tokens"],
            "posteriors": map_from_arrays(domains, col(temp_col)["posteriors"]),
            "rate": col(temp_col)["rate"],
        }
    )
    copies = floor(col("rate") + deterministic_uniform("doc_id", "text", lit(seed)))
    return docs_with_rates.withColumn("copies", copies.cast("int")).drop(temp_col)


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row, with all its columns, as many times as ``assign_rates`` samples it."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    docs_with_copies = assign_rates(wrapped, mixture, seed)
    return docs_with_copies.select(
        "row", explode(array_repeat(lit(0), "copies"))
    ).select("row.*")


def _compute_memberships(
    classifier: DomainClassifier, texts: pa.Array
) -> pa.RecordBatch:
    word_counts, posteriors = classifier.classify(texts)
    posterior_lists = to_list_array(
        posteriors.ravel(), np.arange(len(texts) + 1) * posteriors.shape[1]
    )
    return pa.record_batch({"tokens": word_counts + 1, "posteriors": posterior_lists})


def _compute_target_shares(
    names, token_counts: np.ndarray, weights: Weights
) -> np.ndarray:
    if callable(weights):
        weights = weights(
            {name: n / token_counts.sum() for name, n in zip(names, token_counts) if n}
        )
    raw_weights = np.array([weights.get(name, 0.0) for name in names], float)
    if not (
        np.isfinite(raw_weights).all()
        and raw_weights.min() >= 0
        and raw_weights.sum() > 0
    ):
        raise ValueError(
            f"Weights must not be negative, and one of {names} needs a positive one"
        )
    return raw_weights / raw_weights.sum()


def _run_gradient_descent(
    membership_df: DataFrame, mixture: Mixture, overlap, token_counts, abs_tol: float
) -> Mixture:
    """Fit the steps. Preconditioning by the inverse group overlap makes a step size of 1 safe."""
    clipped_targets = _clip_targets(mixture, token_counts)
    totals = previous = mixture.start_rate * token_counts
    for iteration in range(MAX_STEPS):
        stalled = iteration > 0 and abs(totals - previous).max() <= abs_tol / 10
        if stalled or abs(totals - clipped_targets).max() <= abs_tol:
            break
        step = _solve_step(
            _apply_momentum(totals, previous, iteration) - clipped_targets,
            overlap,
            token_counts,
        )
        mixture = replace(mixture, steps=(*mixture.steps, step))
        totals, previous = _compute_expected_tokens(membership_df, mixture), totals
    return replace(mixture, expected=totals)


def _solve_step(
    residuals: np.ndarray, overlap: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Solve the regularized group overlap system for a step. ``overlap`` holds the domain rows.

    Sources are disjoint, so eliminating them leaves one equation per domain (the Schur complement).
    """
    num_domains = len(overlap)
    ridge = RIDGE * np.maximum(token_counts, 1)
    domain_block, cross_block = np.hsplit(overlap, [num_domains])
    diagonal = (token_counts + ridge)[num_domains:]
    schur = (
        domain_block
        + np.diag(ridge[:num_domains])
        - (cross_block / diagonal) @ cross_block.T
    )
    domain_step = np.linalg.solve(
        schur,
        residuals[:num_domains] - (cross_block / diagonal) @ residuals[num_domains:],
    )
    return np.concatenate(
        [domain_step, (residuals[num_domains:] - domain_step @ cross_block) / diagonal]
    )


def _clip_targets(mixture: Mixture, token_counts: np.ndarray) -> np.ndarray:
    """Cap each target at the tokens its group can supply, which may shrink the overall mixture."""
    capped = np.minimum(mixture.targets, mixture.max_rate * token_counts)
    marginals = np.split(capped, [len(mixture.classifier.domains)])
    total = min(marginal.sum() for marginal in marginals)
    return np.concatenate(
        [marginal * total / (marginal.sum() or 1) for marginal in marginals]
    )


def _apply_momentum(
    current: np.ndarray, previous: np.ndarray, iteration: int
) -> np.ndarray:
    return current + iteration / (iteration + 3) * (current - previous)


def _compute_expected_tokens(membership_df: DataFrame, mixture: Mixture) -> np.ndarray:
    def sum_expected_tokens(
        tokens: np.ndarray, memberships: MembershipMatrix
    ) -> np.ndarray:
        return memberships.totals(tokens * mixture.rates(memberships))

    return _sum_over_documents(
        membership_df, mixture, sum_expected_tokens, mixture.targets.shape
    )


def _sum_over_documents(
    membership_df: DataFrame, mixture: Mixture, batch_fn: Callable, shape: tuple
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch's token counts and memberships, and sum the results."""

    def sum_partition(batches):
        sums = np.zeros(shape)
        for batch in batches:
            memberships = mixture.memberships(batch["posteriors"], batch["source"])
            sums += batch_fn(batch["tokens"].to_numpy(), memberships)
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "value": sums.flat[indices]})

    partial_sums = membership_df.mapInArrow(sum_partition, "place long, value double")
    indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    totals = np.zeros(shape)
    totals.flat[indices.to_numpy()] = values.to_numpy()
    return totals
