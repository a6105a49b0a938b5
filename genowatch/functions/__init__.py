"""Column expressions shared by the jobs. Everything here is a Catalyst
expression, so it runs inside whole-stage code generation."""
