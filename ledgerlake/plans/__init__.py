"""Jobs: compositions of operators that read a landed folder and write lake tables."""
