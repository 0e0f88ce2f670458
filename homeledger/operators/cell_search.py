"""K-nearest-neighbour search over earlier events in one grid cell, for a batch of query events."""

import numpy as np
import pyarrow as pa

from homeledger.functions.geo import EARTH_RADIUS_M

# Allowance for floating-point error in the distance to a bounding box.
ROUNDING_TOLERANCE_M = 1e-6

_PATCH_SIZE = 16
# Target number of (query, patch) lower bounds computed per batch.
_BOUNDS_PER_BATCH = 2**16


def search_cell(
    visitors: pa.Table, members: pa.Table, k: int, radius_m: int, window_days: int
) -> pa.Table:
    """Find up to ``k`` nearest earlier ``members`` for each query event in ``visitors``.

    Returns ``visitors`` with its neighbours in ``found`` and the number of distances computed in
    ``n_distances``.

    Members are split into small spatial patches. Each query scans them nearest first and stops
    when no remaining patch can improve its top ``k``. Distance and the id tie-breaker are packed
    into one score: distance in metres times the number of members, plus the member's rank by id.
    """
    members = members.sort_by("id")
    latitude, longitude, day = _extract_event_arrays(members)
    n = len(members)
    sentinel_score = (int(radius_m) + 1) * n
    padded_indices = _split_into_patches(latitude, longitude)
    patches = padded_indices % n
    (south, north), (west, east), (first_day, last_day), (min_index, _) = (
        (values.min(1), values.max(1))
        for values in (latitude[patches], longitude[patches], day[patches], patches)
    )

    def search_batch(
        lat: np.ndarray, lon: np.ndarray, query_day: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        deltas = lat - np.clip(lat, south, north), lon - np.clip(lon, west, east)
        box_distance = (
            _haversine_m(*deltas, lat, np.maximum(-south, north)) - ROUNDING_TOLERANCE_M
        )
        in_window = (query_day > first_day) & (query_day <= last_day + window_days)
        lower_bounds = np.where(
            in_window, _round_metres(box_distance) * n + min_index, sentinel_score
        )
        best_scores = np.full((len(query_day), k), sentinel_score)
        n_distances = np.zeros(len(query_day), np.int64)
        active = np.arange(len(query_day))
        while len(active):
            patch = lower_bounds[active].argmin(1)
            can_improve = lower_bounds[active, patch] < best_scores[active, -1]
            active = active[can_improve]
            patch = patch[can_improve]
            lower_bounds[active, patch] = sentinel_score
            candidates = patches[patch]
            deltas = (
                latitude[candidates] - lat[active],
                longitude[candidates] - lon[active],
            )
            scores = (
                _round_metres(_haversine_m(*deltas, lat[active], latitude[candidates]))
                * n
                + candidates
            )
            age_days = query_day[active] - day[candidates]
            scores[
                (age_days < 1) | (age_days > window_days) | (padded_indices[patch] >= n)
            ] = sentinel_score
            best_scores[active] = np.sort(np.hstack([best_scores[active], scores]))[
                :, :k
            ]
            n_distances[active] += candidates.shape[1]
        return best_scores, n_distances

    n_batches = 1 + len(visitors) * len(patches) // _BOUNDS_PER_BATCH
    batches = (
        np.array_split(values[:, None], n_batches)
        for values in _extract_event_arrays(visitors)
    )
    best_scores, n_distances = map(np.concatenate, zip(*map(search_batch, *batches)))
    is_match = best_scores < sentinel_score
    distances, member_indices = np.divmod(best_scores[is_match], n)
    neighbours = members.select(["id", "payload"]).take(member_indices)
    fields = [
        pa.array(distances, pa.int32()),
        *(c.combine_chunks() for c in neighbours.columns),
    ]
    neighbour_lists = pa.ListArray.from_arrays(
        np.append(0, is_match.sum(1).cumsum()),
        pa.StructArray.from_arrays(fields, ["distance_m", *neighbours.column_names]),
    )
    return visitors.append_column("found", neighbour_lists).append_column(
        "n_distances", [n_distances]
    )


def _extract_event_arrays(events: pa.Table) -> list[np.ndarray]:
    return [events[name].to_numpy() for name in ("latitude", "longitude", "day")]


def _split_into_patches(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Return one row of point indices per patch, using k-d tree median splits on the wider axis.

    Rows are padded to equal length with repeated indices, offset by the number of points.
    """
    n = len(latitude)
    depth = ((n - 1) // _PATCH_SIZE).bit_length()
    indices = np.arange(n + -n % 2**depth)[None]
    for _ in range(depth):
        lat = latitude[indices % n]
        lon = longitude[indices % n]
        sort_keys = np.where(
            (np.ptp(lat, axis=1) > np.ptp(lon, axis=1))[:, None], lat, lon
        )
        indices = np.take_along_axis(indices, sort_keys.argsort(kind="stable"), 1)
        indices = indices.reshape(2 * len(indices), -1)
    return indices


def _haversine_m(
    delta_lat: np.ndarray,
    delta_lon: np.ndarray,
    latitude_a: np.ndarray,
    latitude_b: np.ndarray,
) -> np.ndarray:
    cos_product = np.cos(np.radians(latitude_a)) * np.cos(np.radians(latitude_b))
    haversine = (
        np.sin(np.radians(delta_lat) / 2) ** 2
        + cos_product * np.sin(np.radians(delta_lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))


def _round_metres(metres: np.ndarray) -> np.ndarray:
    return (metres + 0.5).astype(np.int64)
