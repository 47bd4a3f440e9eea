"""Jobs over the named tables of a data folder.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that publish tables write them
under the shared checkpoint folder of the session.
"""
