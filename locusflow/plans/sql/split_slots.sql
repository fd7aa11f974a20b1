SELECT * FROM unpivot_alleles JOIN stratified_split USING (cellid, descent)
