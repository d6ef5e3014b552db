"""Link graph operators: construction from HTML, metrics, ranking and connected components."""
