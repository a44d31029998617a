"""touchline: marketing attribution and analytics on Spark DataFrames.

The package turns landed sessions, costs and conversions into customer
journeys, phase credit and daily channel reports, and adds audits, customer
analytics, media mix modelling and tabular machine learning.  Every public
function takes and returns DataFrames (or writes a table) so that Catalyst
plans the whole job; Python runs inside tasks only where a step needs a
per-group numeric solve.
"""

from touchline.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
