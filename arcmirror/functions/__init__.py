"""Column expressions shared by the operators: HTML anchors, mirror paths and
log-line parsing.  All are built-in Spark expressions evaluated in the JVM."""
