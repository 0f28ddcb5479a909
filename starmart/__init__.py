"""Star-schema ETL for delimited sales extracts, written as Spark DataFrame operators.

The library turns five raw extracts of a wholesale distributor (sales lines,
customers, addresses, regions, divisions) into a customer / locality / time
star around an invoice-level fact, checks it against its source and publishes
it as ';'-delimited CSV.  Every operator is a plain DataFrame -> DataFrame (or
Column -> Column) function so the caller owns the SparkSession and Catalyst
plans the whole job.
"""

NOT_PROVIDED = "Não informado"
"""Fill value for blank text, as the business rules of the extracts require."""

__all__ = ["NOT_PROVIDED"]
