"""Short example jobs, each named after the single operation it demonstrates.

Recipes run like any other job and serve as a usage reference.
"""
