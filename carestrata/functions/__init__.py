"""Column expressions shared by all jobs. They use only built-in functions, so they run entirely in the JVM."""
