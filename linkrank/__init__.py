"""linkrank: link analysis on Spark.

Ranks the nodes of large directed multigraphs with the damped lazy-walk rule

    r_0(v)     = 1.0 for every node that has an out-link
    r_{k+1}(v) = round6( sum over link rows (u, v) of (1/out(u) * r_k(u)) * d
                         + r_k(v) * (1 - d) )

with ``d`` and ``1 - d`` narrowed to float32 and ``round6`` rounding half-even on
the exact binary value.  There is no teleport term: rank that reaches a page
without out-links leaves the graph, and closed groups of pages keep theirs.

Every operator is a function from DataFrames to DataFrames, so Spark plans the
whole job.  The subpackages are:

* ``functions``  column expressions (rounding, damping constants, parsing)
* ``sources``    readers and writers for tables and the exchange text formats
* ``operators``  graph and rank operators, ordering, approximations
* ``plans``      end-to-end jobs built from the operators
* ``streaming``  Structured Streaming jobs over link records
"""

from linkrank.functions.numeric import Damping, round6
from linkrank.operators.rank import RankGraph, rank_links, rank_links_history

__all__ = ["Damping", "RankGraph", "rank_links", "rank_links_history", "round6"]
