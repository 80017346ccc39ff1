"""End-to-end jobs over the bank, card and shop tables.

Every job takes a SparkSession and the folder holding the tables
(``<name>.parquet`` each) and returns a DataFrame; jobs that publish results
also take an output target. Modules:

* ``contacts`` -- bank contact preparation, encoding and data-quality reports
* ``deposit``  -- term-deposit classification (logistic regression, forest)
* ``default``  -- credit-default forests
* ``card``     -- card fraud models, tuning and reports
* ``spend``    -- shop spend regression
"""
