-- One standard coding per code-map row.
SELECT local_code, code_system AS system, code, display FROM harmony
