"""DataFrame -> DataFrame operators over listings, observations, requests and the serving table.

- ``cleaning``: typing feed text, completeness, dates, the per-VIN winner and merges
- ``summary``: stock summaries, key checks, top-k, RMSE, prediction bias
- ``sketches``: approximate quantiles and distinct counts
- ``comparables``: asking prices against vehicles of the same model and similar mileage
- ``quality``: rejected rows and repeated VINs in the raw feed
- ``model``: feature rows, the VIN-hash split, the forest pipeline, scoring
- ``serving``: serving rows, request validation, price gaps, changes, upserts
- ``nearest``: the nearest-value join and single nearest lookup
- ``quotes``: pricing requests by nearest listing or by the model
- ``observations``: latest rows, late arrivals, price changes, dealer activity
"""
