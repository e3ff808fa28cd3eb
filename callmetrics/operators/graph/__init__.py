"""Graph algorithms over DataFrames of edges with bigint ``src`` and ``dst`` columns.

Every iteration is written to the shared checkpoint directory, so query plans stay short and losing
an executor costs only one step. Edges of high-degree nodes are spread across tasks to avoid skew.
"""
