"""Vectorised variational inference of topic mixtures (Hoffman, Blei and Bach, 2010).

``affinities`` has shape (terms, topics). Each document is a list of term ``indices`` and a list of ``values``, and
``gamma`` holds its unnormalised topic mixture. Working arrays index documents along their last axis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_TOLERANCE = 1e-3
_EPSILON = 1e-100

# Batch size limits that keep the working arrays in the CPU cache.
_TEXTS_PER_BATCH = 1024
_CELLS_PER_BATCH = 1 << 18

# Series coefficients of exp(digamma(y + 1/2)) / y, in descending powers of 1 / y^2.
_EXP_DIGAMMA_SERIES = (
    0.08238185223878776,
    -0.020734675824368137,
    0.007365033269308669,
    -0.0039535574489730305,
    0.003552482914462081,
    -0.006423611111111111,
    0.041666666666666664,
    1.0,
)

# A float's exponent and top 12 mantissa bits select its cell in the exp(digamma) lookup table.
_BITS_WITHIN_CELL = 40
_FIRST_CELL, _END_CELL = (
    np.array([2.0**-4, 2.0**12]).view(np.int64) >> _BITS_WITHIN_CELL
).tolist()

# Populated lazily so that the lookup table is not serialised with each task.
_quadratic_coefficient_cache: list[np.ndarray] = []


def compute_term_affinities(topics: np.ndarray) -> np.ndarray:
    """Compute exp(E[ln p]) for each term probability p, given one column of Dirichlet parameters per topic."""
    return np.ascontiguousarray(_by_series(topics) / _by_series(topics.sum(axis=0)))


def shares(
    indices: pa.Array, values: pa.Array, affinities: np.ndarray, start: np.ndarray
) -> pa.Array:
    """Infer each document's topic distribution, initialised from ``start``. Empty documents get a uniform one."""
    gamma = np.ones((len(indices), len(start)))
    for rows, term_ids, term_values in _batch_by_length(indices, values):
        gamma[rows] = _iterate_until_converged(
            affinities, term_ids, term_values, np.tile(start[:, None], len(rows))
        ).T
    gamma /= gamma.sum(axis=1, keepdims=True)
    return pa.ListArray.from_arrays(
        np.arange(len(indices) + 1) * len(start), gamma.ravel()
    )


def select_topics_above_threshold(
    topic_shares: pa.Array, thresholds: np.ndarray
) -> pa.Array:
    """Return the topics whose share exceeds each document's threshold, ordered by descending share, then topic id."""
    values = topic_shares.flatten().to_numpy()
    offsets = topic_shares.offsets.to_numpy()
    flat_indices = np.flatnonzero(values > np.repeat(thresholds, np.diff(offsets)))
    rows = topic_shares.value_parent_indices().to_numpy()[flat_indices]
    topics = (flat_indices - offsets[rows])[np.lexsort((-values[flat_indices], rows))]
    return pa.ListArray.from_arrays(
        np.searchsorted(flat_indices, offsets), topics.astype(np.int32)
    )


def add_expected_counts(
    totals: np.ndarray,
    indices: pa.Array,
    values: pa.Array,
    affinities: np.ndarray,
    initial_gamma: np.ndarray,
) -> None:
    """Accumulate each document's expected topic-term counts into ``totals[topic, term]`` in place."""
    for rows, term_ids, term_values in _batch_by_length(indices, values):
        gamma = _iterate_until_converged(
            affinities, term_ids, term_values, initial_gamma[rows].T.copy()
        )
        for doc_ids in _split_into_batches(
            np.arange(len(rows)), len(term_ids) * len(totals)
        ):
            batch_term_ids = term_ids.take(doc_ids, axis=1)
            batch_affinities = _gather_affinities(affinities, batch_term_ids)
            weights = _exp_digamma(gamma.take(doc_ids, axis=1))
            batch_affinities *= _compute_ratios(
                batch_affinities, term_values.take(doc_ids, axis=1), weights
            )
            for total, affinity, weight in zip(totals, batch_affinities, weights):
                # An unpickled array has a separate dtype instance, which makes np.add.at ten times slower.
                np.add.at(
                    total,
                    batch_term_ids.ravel(),
                    (affinity * weight).ravel().view(total.dtype),
                )


def _batch_by_length(
    indices: pa.Array, values: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket documents by length and yield each bucket's row indices, term ids and zero-padded values."""
    lengths = indices.value_lengths().to_numpy().astype(np.int64)
    term_ids = indices.flatten().to_numpy()
    term_values = values.flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    pad_multiple = 1 << np.maximum(np.frexp(lengths)[1] - 2, 2)
    padded_lengths = -(-lengths // pad_multiple) * pad_multiple
    for padded_length in np.unique(padded_lengths[padded_lengths > 0]):
        rows = np.flatnonzero(padded_lengths == padded_length)
        positions = np.arange(padded_length)[:, None]
        valid_mask = positions < lengths[rows]
        flat_indices = offsets[rows] + positions * valid_mask
        yield rows, term_ids[flat_indices], term_values[flat_indices] * valid_mask


def _split_into_batches(doc_ids: np.ndarray, cells_per_doc: int) -> list[np.ndarray]:
    batch_size = min(_CELLS_PER_BATCH // cells_per_doc + 1, _TEXTS_PER_BATCH)
    return np.array_split(doc_ids, -(-len(doc_ids) // batch_size))


def _gather_affinities(affinities: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """Gather the affinities for ``term_ids`` into an array of shape (topics, positions, documents)."""
    return affinities.take(term_ids, axis=0).transpose(2, 0, 1).copy()


def _iterate_until_converged(
    affinities: np.ndarray,
    term_ids: np.ndarray,
    term_values: np.ndarray,
    gamma: np.ndarray,
) -> np.ndarray:
    """Update ``gamma`` in place until every document has converged.

    A few documents need far more iterations than the rest, so stragglers from all batches are rebatched together.
    """
    active_ids = np.arange(gamma.shape[1])
    while len(active_ids):
        batches = _split_into_batches(active_ids, len(term_ids) * len(gamma))
        stragglers = []
        for doc_ids in batches:
            batch_affinities = _gather_affinities(
                affinities, term_ids.take(doc_ids, axis=1)
            )
            max_active = len(doc_ids) // 2 if len(batches) > 1 else 0
            stragglers.append(
                _update_mixtures(
                    gamma,
                    doc_ids,
                    batch_affinities,
                    term_values.take(doc_ids, axis=1),
                    max_active,
                )
            )
        active_ids = np.concatenate(stragglers)
    return gamma


def _update_mixtures(
    gamma: np.ndarray,
    doc_ids: np.ndarray,
    batch_affinities: np.ndarray,
    term_values: np.ndarray,
    max_active: int,
) -> np.ndarray:
    """Update ``gamma`` for ``doc_ids`` until at most ``max_active`` remain unconverged, and return their ids.

    Converged documents are removed from the working arrays in bulk rather than on every iteration.
    """
    n_topics = len(gamma)
    batch_gamma = gamma.take(doc_ids, axis=1)
    is_active = np.ones(len(doc_ids), bool)
    while (n_active := np.count_nonzero(is_active)) > max_active:
        if 3 * n_active <= 2 * len(doc_ids):
            active_indices, arrays = np.flatnonzero(is_active), (
                doc_ids,
                batch_affinities,
                term_values,
                batch_gamma,
                is_active,
            )
            doc_ids, batch_affinities, term_values, batch_gamma, is_active = (
                array.take(active_indices, axis=-1) for array in arrays
            )
        delta = batch_gamma
        weights = _exp_digamma(batch_gamma)
        batch_gamma = np.einsum(
            "kpt,pt->kt",
            batch_affinities,
            _compute_ratios(batch_affinities, term_values, weights),
        )
        batch_gamma *= weights
        batch_gamma += 1 / n_topics
        delta -= batch_gamma
        exceeds_tolerance = np.abs(delta, out=delta).sum(axis=0) > _TOLERANCE * n_topics
        if len(converged := np.flatnonzero(is_active & ~exceeds_tolerance)):
            gamma[:, doc_ids[converged]] = batch_gamma.take(converged, axis=1)
            is_active &= exceeds_tolerance
    gamma[:, doc_ids[is_active]] = batch_gamma.compress(is_active, axis=1)
    return doc_ids[is_active]


def _compute_ratios(
    batch_affinities: np.ndarray, term_values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    phi_norm = np.einsum("kpt,kt->pt", batch_affinities, weights)
    phi_norm += _EPSILON
    return np.divide(term_values, phi_norm, out=phi_norm)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) by piecewise quadratic interpolation.

    This matches the series to a relative error of 3e-10 at less than half the cost.
    """
    cell_indices = x.view(np.int64) >> _BITS_WITHIN_CELL
    cell_indices -= _FIRST_CELL
    if cell_indices.view(np.uint64).max() >= _END_CELL - _FIRST_CELL:
        return _by_series(x)
    if not _quadratic_coefficient_cache:
        _quadratic_coefficient_cache[:] = _get_quadratic_coefficients()
    # All indices are in range; "clip" is used because it is the fastest mode.
    result = _quadratic_coefficient_cache[0].take(cell_indices, mode="clip")
    for coefficients in _quadratic_coefficient_cache[1:]:
        result *= x
        result += coefficients.take(cell_indices, mode="clip")
    return result


def _get_quadratic_coefficients() -> list[np.ndarray]:
    """Return the coefficients of x^2, x and 1 that interpolate the series at each cell's three Chebyshev nodes."""
    edges = (np.arange(_FIRST_CELL, _END_CELL + 1) << _BITS_WITHIN_CELL).view(float)
    midpoint = (edges[1:] + edges[:-1]) / 2
    spacing = np.diff(edges) * 3**0.5 / 4
    y_left, y_mid, y_right = (
        _by_series(midpoint + sign * spacing) for sign in (-1, 0, 1)
    )
    quad_coeff = (y_left + y_right - 2 * y_mid) / (2 * spacing**2)
    slope = (y_right - y_left) / (2 * spacing)
    return [
        quad_coeff,
        slope - 2 * quad_coeff * midpoint,
        y_mid - midpoint * (slope - quad_coeff * midpoint),
    ]


def _by_series(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) from the asymptotic series at x + 6.

    The digamma recurrence subtracts the reciprocals of x through x + 5, which are summed in pairs.
    """
    shifted = x + 2.5
    product = (x + 5) * x
    result = _evaluate_polynomial(product, (-6, -40, -48))
    result *= shifted
    result /= (product + 4) * (product + 6) * product
    result -= _mllib_digamma_error(x)
    np.exp(result, out=result)
    shifted += 3
    result *= shifted
    shifted *= shifted
    result *= _evaluate_polynomial(
        np.divide(1, shifted, out=shifted), _EXP_DIGAMMA_SERIES
    )
    return result


def _mllib_digamma_error(x: np.ndarray) -> np.ndarray:
    """Return the error in MLlib's digamma, which is reproduced so that topic shares match MLlib's.

    MLlib underestimates digamma by 1 / (60 z^4), where z is x incremented by 1 until it is at least 49.
    """
    z = x - np.floor(x)
    z += 49
    np.maximum(z, x, out=z)
    z *= z
    z *= z
    return np.divide(1 / 60, z, out=z)


def _evaluate_polynomial(x: np.ndarray, coefficients: tuple[float, ...]) -> np.ndarray:
    value = coefficients[0] * x
    for coefficient in coefficients[1:-1]:
        value += coefficient
        value *= x
    value += coefficients[-1]
    return value
