"""Detect hubs: very large, dense clusters that would skew cell sizes in any grid.

Vectors within half the threshold angle of a hub's centroid are all linked to each other, so their links can be counted
without pairwise comparison. Only vectors within 1.5 times the threshold angle of the centroid can be linked to them.
"""

from dataclasses import dataclass

import numpy as np

ROUNDING_MARGIN = 1e-9
# Expected number of seed vectors tried in a cluster that is just large enough to be a hub.
TRIES_PER_CLUSTER = 8


@dataclass(frozen=True)
class HubCentroids:
    """Unit-length hub centroids, each valid only within its group of comparable vectors."""

    centres: np.ndarray
    groups: np.ndarray
    angle: float

    def place(
        self, vectors: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned hub (-1 if none) and a mask of the other hubs it must probe.

        Hub members only probe hubs with a higher index, so each cross-hub pair is compared once.
        """
        hub_ids = np.full(len(vectors), -1)
        probe_mask = np.zeros((len(vectors), len(self.groups)), bool)
        for hub, (centroid, group) in enumerate(zip(self.centres, self.groups)):
            similarities = np.where(groups == group, vectors @ centroid, -np.inf)
            hub_ids[
                (hub_ids < 0)
                & (similarities > np.cos(self.angle / 2) + ROUNDING_MARGIN)
            ] = hub
            probe_mask[:, hub] = (
                similarities >= np.cos(1.5 * self.angle) - ROUNDING_MARGIN
            )
        return hub_ids, probe_mask & (np.arange(len(self.groups)) > hub_ids[:, None])


def find_hubs(
    sample: np.ndarray, groups: np.ndarray, cosine: float, least_members: int
) -> HubCentroids:
    """Find hubs in a shuffled sample. Each needs at least ``least_members`` vectors, which bounds the hub count."""
    angle = np.arccos(cosine)
    is_unassigned = np.ones(len(sample), bool)
    centroids_by_seed = {}
    for seed in range(
        min(len(sample), TRIES_PER_CLUSTER * len(sample) // least_members)
    ):
        is_eligible = is_unassigned & (groups == groups[seed])
        neighbours = sample[is_eligible & (sample @ sample[seed] >= cosine)]
        if len(neighbours) >= least_members:
            centroid = neighbours.sum(0) / np.linalg.norm(neighbours.sum(0))
            is_member = is_eligible & (sample @ centroid > np.cos(angle / 2))
            if is_member.sum() >= least_members:
                centroids_by_seed[seed], is_unassigned = (
                    centroid,
                    is_unassigned & ~is_member,
                )
    return HubCentroids(
        np.array(list(centroids_by_seed.values())),
        groups[list(centroids_by_seed)],
        angle,
    )
