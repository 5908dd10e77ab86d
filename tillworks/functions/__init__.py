"""Column expressions shared by all jobs. They use Spark built-ins and run in the JVM."""
