"""Vectorized intersection of sorted rating histories for batches of user pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.kernels.arrays import flatten, to_list_array


def intersect(pairs: pa.Table, histories: pa.Table) -> pa.Table:
    """Return the common ``product_ids``, with ``ratings_a`` and ``ratings_b``, for each user pair.

    ``histories`` must have one row for each ``user_a`` and ``user_b``, with ascending
    ``product_ids`` and their ``ratings``. Each product in a pair's shorter history is looked up in
    the longer one by binary search.
    """
    histories = histories.sort_by("user_id")
    user_ids = histories["user_id"].to_numpy()
    lengths = pc.list_value_length(histories["product_ids"]).to_numpy()
    product_ids = flatten(histories["product_ids"])
    ratings = flatten(histories["ratings"])
    product_codes = np.unique(product_ids, return_inverse=True)[1]
    # A composite (user, product) key turns all histories into a single sorted array.
    keys = (
        np.repeat(np.arange(len(user_ids)) * len(product_codes), lengths)
        + product_codes
    )

    a_idx, b_idx = (
        np.searchsorted(user_ids, pairs[column].to_numpy())
        for column in ("user_a", "user_b")
    )
    a_is_probe = lengths[a_idx] <= lengths[b_idx]
    probe_users, target_users = np.where(a_is_probe, [a_idx, b_idx], [b_idx, a_idx])
    probe_lengths = lengths[probe_users]
    probe_ends = np.cumsum(probe_lengths)
    probe_idx = np.repeat(
        np.cumsum(lengths)[probe_users] - probe_ends, probe_lengths
    ) + np.arange(probe_lengths.sum())
    lookup_keys = (
        np.repeat(target_users * len(product_codes), probe_lengths)
        + product_codes[probe_idx]
    )
    target_idx = np.searchsorted(keys, lookup_keys)

    matches = np.flatnonzero(keys.take(target_idx, mode="clip") == lookup_keys)
    probe_idx = probe_idx[matches]
    target_idx = target_idx[matches]
    n_common = np.diff(np.searchsorted(matches, probe_ends), prepend=0)
    rating_a_idx = np.where(np.repeat(a_is_probe, n_common), probe_idx, target_idx)
    return pa.table(
        {
            "user_a": pairs["user_a"],
            "user_b": pairs["user_b"],
            "product_ids": to_list_array(product_ids[probe_idx], n_common),
            "ratings_a": to_list_array(ratings[rating_a_idx], n_common),
            "ratings_b": to_list_array(
                ratings[probe_idx + target_idx - rating_a_idx], n_common
            ),
        }
    )
