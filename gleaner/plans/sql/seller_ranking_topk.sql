SELECT * FROM ({ranking}) r WHERE row_num <= 10
