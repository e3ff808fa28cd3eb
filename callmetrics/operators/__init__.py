"""Generic DataFrame operators that stay parallel under heavy key skew.

They contain no domain logic; ``callmetrics.plans`` applies them to calls and tips.
"""
