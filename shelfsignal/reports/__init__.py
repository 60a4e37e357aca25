"""Reports built on the marts.

Sums are exact and treat null as 0. Ratios are unrounded doubles and are null when the denominator
is zero. Weeks with a null promotion flag are treated as not promoted.
"""
