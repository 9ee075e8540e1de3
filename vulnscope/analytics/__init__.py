"""Analytical queries over the warehouse tables.

Vulnerabilities are counted at three grains, so totals can differ: a *match* is one report entry,
a *finding* is one distinct vulnerability in one package of one image, and a *vulnerability*
is one advisory. "Scanned" images include those whose pull or scan failed; "succeeded" ones do not.
"""
