SELECT line_no, label, features FROM libsvm_points
