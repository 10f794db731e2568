"""Graph algorithms over the prerequisite edges of each game's tech tree.

A typical tree has a few hundred edges and is best traversed in memory within one task, with all
games in parallel (``small``). Trees above the size limit use iterative joins instead (``large``).
Both return the same rows, and neither has a depth limit. ``reports`` selects the implementation.
"""
