"""The student-habit survey configured as concrete jobs over the generic operators."""
