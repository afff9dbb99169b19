"""roamlytics: batch and streaming analytics on geotagged photos and movie ratings, on Spark.

The library turns raw photo, place, movie and rating records into per-user travel
timelines, country visits with stay-length statistics, per-genre rating averages and
most-rated titles.  Every job is a plain function from DataFrames to a DataFrame, so
Catalyst plans the whole pipeline; the subpackages hold the building blocks:

* ``functions`` - column expressions (date parsing, country readings, text cleaning, CSV fields)
* ``sources``   - readers for the stored tables and landed text lines, sinks and catalog tables
* ``operators`` - reusable relational operators (run detection, top-k, latest-version, sketches)
* ``plans``     - the end-to-end jobs, composed from the above
* ``streaming`` - incremental versions of the jobs over files as they land
"""

__version__ = "0.1.0"
