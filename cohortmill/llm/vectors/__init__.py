"""Near-duplicate embedding detection using a robustly pruned proximity graph (Subramanya et al., 2019).

`shards` assigns vectors to overlapping clusters, `graph` builds and searches the graph of one
shard, `dedup` runs both over all shards, and `audit` measures recall against brute force.
"""

from cohortmill.llm.vectors.dedup import link_vectors
from cohortmill.llm.vectors.graph import Index

__all__ = ["Index", "link_vectors"]
